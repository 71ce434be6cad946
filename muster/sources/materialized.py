"""Tables written once per state of their inputs and read by every job.

Such a table is derived from the feeds by a costly plan.  It is written to a new
folder, and a state file then names it together with the source files it was made
from, so new input gives a new table and an unchanged one is never rebuilt.  The
write also cuts the lineage: a lost executor re-reads Parquet instead of repeating
the plan.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muster.session import folder_key, work_dir
from muster.sources.generations import current_state, file_system, publish_state
from muster.sources.tables import table_path


def source_files(spark: SparkSession, base_dir: str, tables: Sequence[str]) -> dict[str, dict[str, str]]:
    """Per table of ``base_dir``, its files with their length and modification time.

    Files are named as ``row_file`` names the file of a row.
    """
    found = {}
    for name in tables:
        path, fs = file_system(spark, table_path(base_dir, name))
        found[name] = {}
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            status = files.next()
            if not status.getPath().getName().startswith(("_", ".")):       # marks of writers, not data
                found[name][status.getPath().toUri().getRawPath()] = f"{status.getLen()}|{status.getModificationTime()}"
    return found


def row_file() -> Column:
    """The path of the file that a row was read from, without file system and host."""
    return F.regexp_replace("_metadata.file_path", r"^[^:/]+:(?://[^/]*)?", "")


def source_signature(spark: SparkSession, base_dir: str, tables: Sequence[str]) -> str:
    """A short hash of the files behind ``tables`` in ``base_dir``."""
    files = source_files(spark, base_dir, tables)
    return hashlib.sha256(json.dumps(files, sort_keys=True).encode()).hexdigest()[:20]


def materialized(spark: SparkSession, name: str, base_dir: str, sources: Sequence[str],
                 build: Callable[[], DataFrame], sort_by: Sequence[str] = (), version: str = "1") -> DataFrame:
    """Read table ``name`` for the current state of ``sources``, writing it first if needed.

    ``version`` names the rules that ``build`` applies; a new one gives a new
    table.  When two jobs build it at once, both read the table published first.
    """
    root = work_dir(spark, "tables", name, folder_key(base_dir))
    made_from = {"files": source_files(spark, base_dir, sources), "version": version}
    number, state = current_state(spark, root)
    while {key: state.get(key) for key in made_from} != made_from:
        plan, folder = build(), f"written={uuid.uuid4().hex}"
        (plan.sortWithinPartitions(*sort_by) if sort_by else plan).write.parquet(f"{root}/{folder}")
        state = {**made_from, "schema": plan.schema.jsonValue(), "folder": folder}
        if not publish_state(spark, root, number + 1, state):
            number, state = current_state(spark, root)
    return spark.read.schema(T.StructType.fromJson(state["schema"])).parquet(f"{root}/{state['folder']}")
