"""Tables and exports whose current state is named by a small numbered file.

A writer puts its data into a folder of its own and then publishes a state that
names it.  Readers take the state with the highest number, so they see the old
data or the new, never a half-written mix, and a writer that stops halfway leaves
everything as it was.  Data that no state names any more is left for you to remove.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and the file system it is on."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_state(spark: SparkSession, root: str) -> tuple[int, dict]:
    """The number and content of the newest state below ``root``; ``(0, {})`` if there is none."""
    folder, fs = file_system(spark, f"{root}/states")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
    if not numbers:
        return 0, {}
    newest, _ = file_system(spark, f"{root}/states/{max(numbers):08d}.json")
    stream = fs.open(newest)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def publish_state(spark: SparkSession, root: str, number: int, state: dict) -> bool:
    """Make ``state`` the newest one unless another writer took its ``number``; returns whether it did."""
    draft, fs = file_system(spark, f"{root}/states/{uuid.uuid4().hex}.draft")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(state).encode()))
    stream.close()
    final, _ = file_system(spark, f"{root}/states/{number:08d}.json")
    if not fs.exists(final) and fs.rename(draft, final):
        return True
    fs.delete(draft, False)
    return False
