"""Member and channel directories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions import activity
from muster.operators.core import latest_per_key


def member_names(member_directory: DataFrame) -> DataFrame:
    """Latest snapshot per member id, with the display name used everywhere.

    ``pax`` is the profile display name, or the top-level real name when the
    display name is the empty string; a null display name gives a null pax.
    """
    flat = member_directory.select(
        "id", "fetched_at",
        F.col("profile.display_name").alias("display_name"),
        "real_name", "is_bot", "deleted")
    latest = latest_per_key(flat, ["id"], "fetched_at")
    pax = (F.when(F.col("display_name") == "", F.col("real_name"))
           .otherwise(F.col("display_name")))
    return latest.select("id", pax.alias("pax"), "display_name", "real_name", "is_bot", "deleted")


def site_directory(channels: DataFrame) -> DataFrame:
    """Channels with the kind of site each one is."""
    return channels.select("id", "name", "region",
                           activity.site_kind(F.col("name")).alias("kind"), "is_archived")


def namesake_members(names: DataFrame) -> DataFrame:
    """Names held by more than one member id."""
    return (names.where(F.col("pax").isNotNull())
            .groupBy("pax")
            .agg(F.count_distinct("id").alias("members"),
                 F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.col("members") > 1))


def current_entries(members: DataFrame, channels: DataFrame) -> DataFrame:
    """Members and channels as ``(kind, id, name, region, active)``, one row per id."""
    newest = latest_per_key(members.select("id", "fetched_at", "region"), ["id"], "fetched_at")
    people = member_names(members).join(newest, "id").select(
        F.lit("member").alias("kind"), "id", F.col("pax").alias("name"), "region", (~_true("deleted")).alias("active"))
    places = channels.distinct().select(
        F.lit("channel").alias("kind"), "id", "name", "region", (~_true("is_archived")).alias("active"))
    return people.unionByName(places)


def _true(flag: str) -> Column:
    return F.coalesce(flag, F.lit(False))
