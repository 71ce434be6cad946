"""Activity rules: which reports are rucks, study sessions, blackops or forge.

Each flag is true when the report title matches a pattern (case ignored,
Unicode word boundaries) or the site name equals a special site exactly.
A null title or site makes that part false.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ActivityRule:
    """A flag set by a title pattern or a site name, optionally on one ISO weekday only."""
    flag: str
    title_pattern: str | None
    site: str | None
    weekday: int | None = None


# Title patterns and special site names of the four session kinds.
ACTIVITY_RULES = (
    ActivityRule("ruck_flag", r"(?iuU)\b(?:pre-ruck|preruck)\b", "rucking"),
    ActivityRule("qsource_flag", r"(?iuU)\b(?:qsource)\b|q[1-9]\.[1-9]", "qsource"),
    ActivityRule("blackops_flag", r"(?iuU)\b(?:blackops)\b", "blackops"),
    ActivityRule("forge_flag", r"(?iuU)\b(?:forge)\b", "ao-forge"),
)

# The earlier rule set: bare "ruck" counts, no chapter-number pattern for
# study sessions, and forge sessions count only on Wednesdays (ISO day 3).
EARLIER_ACTIVITY_RULES = (
    ActivityRule("ruck_flag", r"(?iuU)\b(?:pre-ruck|preruck|ruck)\b", "rucking"),
    ActivityRule("qsource_flag", r"(?iuU)\b(?:qsource)\b", "qsource"),
    ActivityRule("blackops_flag", r"(?iuU)\b(?:blackops)\b", "blackops"),
    ActivityRule("forge_flag", r"(?iuU)\b(?:forge)\b", "ao-forge", weekday=3),
)

# Sites whose sessions are never standard sessions.
EXCLUDED_SITES = ("1st-f", "2nd-f", "3rd-f")
# Regular sites are named with this prefix (case-sensitive).
REGULAR_PREFIX = "ao"


def rule_flag(rule: ActivityRule, title: Column, ao: Column, date: Column | None = None) -> Column:
    parts = []
    if rule.title_pattern:
        parts.append(F.coalesce(title.rlike(rule.title_pattern), F.lit(False)))
    if rule.site:
        parts.append(F.coalesce(ao == F.lit(rule.site), F.lit(False)))
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    if rule.weekday is not None:
        if date is None:
            raise ValueError(f"rule {rule.flag} needs the session date")
        out = out & F.coalesce(F.weekday(date) + 1 == rule.weekday, F.lit(False))
    return out


def activity_flags(title: Column, ao: Column, rules=ACTIVITY_RULES,
                   date: Column | None = None) -> dict[str, Column]:
    """The four activity flags as named columns."""
    return {r.flag: rule_flag(r, title, ao, date) for r in rules}


def standard_flag(ruck: Column, qsource: Column, blackops: Column, ao: Column,
                  excluded=EXCLUDED_SITES) -> Column:
    """A standard session: none of ruck, study or blackops, at a non-excluded site.

    Forge sessions and sessions at an unknown (null) site still count.
    """
    at_excluded = F.coalesce(ao.isin(*excluded), F.lit(False))
    return ~ruck & ~qsource & ~blackops & ~at_excluded


def is_regular_site(ao: Column) -> Column:
    return F.coalesce(ao.startswith(REGULAR_PREFIX), F.lit(False))


def site_kind(name: Column) -> Column:
    """Kind of a channel by its name."""
    return (F.when(name == "ao-forge", "forge")
            .when(name.startswith(REGULAR_PREFIX), "regular")
            .when(name == "rucking", "ruck")
            .when(name == "qsource", "study")
            .when(name == "blackops", "blackops")
            .when(name.isin(*EXCLUDED_SITES), "excluded")
            .otherwise("other"))
