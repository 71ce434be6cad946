"""Column expressions that read the free-text session reports.

All patterns are Java regular expressions evaluated by Spark's built-in
``regexp_*`` functions, so parsing stays inside whole-stage codegen.
``(?U)`` makes ``\\s`` and ``\\b`` follow Unicode, and ``(?u)`` makes case
folding Unicode-aware, matching how the reports are written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header of the member roster line ("PAX:", "pax :", "_PAX:_", ...) and of the
# leader line ("Q:", "CoQ:", ...); the capture is the rest of that line, which
# must end in a newline.  No word boundary applies, so "CoQ: " is a leader
# header, and "PAX<@" style headers consume the first mention's "<".
MEMBER_LINE = r"(?iuU)(?:pax(?::\s|\s<|<@|:<|\s:)|_pax:)([^\n]*)\n"
LEADER_LINE = r"(?iuU)(?:q(?::\s|\s<|<@|:<|\s:)|_q:)([^\n]*)\n"
# A member mention, "<@USERID>" or "<@USERID|label>"; the label stays in the id.
MENTION = r"<@([^>\n]*)>"
# Labelled single-line fields such as "Achievement: iron".
FIELD_TEMPLATE = r"(?iuU){label}:([^\n]*)\n"
# Unicode white space as Python's str.strip() sees it: Unicode White_Space
# plus the four ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def first_capture(text: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``; null when nothing matches.

    ``regexp_extract`` cannot tell "no match" from an empty capture, so take
    the first element of all captures instead.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), 0)


def report_title(text: Column) -> Column:
    """Text before the first newline (the whole text when there is none)."""
    return F.substring_index(text, "\n", 1)


def member_line(text: Column, pattern: str = MEMBER_LINE) -> Column:
    return first_capture(text, pattern)


def leader_line(text: Column, pattern: str = LEADER_LINE) -> Column:
    return first_capture(text, pattern)


def mentions(line: Column) -> Column:
    """All mentioned ids in ``line``, in order, repeats kept; [] for null."""
    return F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(MENTION), F.lit(1))


def strip_space(value: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(value, F.lit(_EDGE_SPACE), F.lit(""))


def labelled_field(text: Column, label: str) -> Column:
    """Stripped value after ``label:`` on a newline-terminated line; '' -> null."""
    raw = first_capture(text, FIELD_TEMPLATE.format(label=label))
    return F.nullif(strip_space(raw), F.lit(""))


def clean_name(name: Column) -> Column:
    """Text before the first '(' with trailing spaces removed; null if empty."""
    head = F.regexp_extract(name, r"^([^(]*)", 1)
    return F.when(name.isNull(), None).otherwise(F.nullif(F.rtrim(head), F.lit("")))
