"""Balanced shards that keep linked documents together.

Documents with equal texts are linked.  Balanced label propagation moves
groups of linked documents towards the shard where most of their copies
already are, as far as the shards' quotas allow.  Groups that found no place are
then seated whole where one is open, and unlinked documents fill the shards up,
so that their row counts differ by at most one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.llm.steps import running_total, saved

# While groups move, a shard may hold this share more than its final size.
SLACK = 0.1


def _admitted(flows: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Rows that each shard can take in one round, of ``flows[a, b]`` rows that want to go from a to b.

    A shard takes what it has room for, and as much again as leaves it in the same round.
    """
    wanted = flows.sum(0)
    admitted = wanted.astype(float)
    while True:
        leaving = flows @ (admitted / np.maximum(wanted, 1))
        before, admitted = admitted, np.clip(room + leaving, 0, wanted)
        if np.abs(before - admitted).max() < 0.5:
            return admitted


def _propagate(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Move pieces ``(team, start, rows, shard)`` until none gains or may move.

    A piece is what one group had on one shard at the start.  Each round, a
    group's pieces want to join its largest part on a shard that has room, if
    that is no smaller than their own.  Groups with equal parts choose by hash, so
    that as many rows leave a shard as come, and these trade places.  The largest
    pieces go first, up to what each shard admits.  Every move raises the sum of
    the parts' squares, so the rounds come to an end.
    """
    while True:
        parts = pieces.groupBy("team", "shard").agg(F.sum("rows").alias("part"))
        room = np.full(shards, capacity)
        for r in parts.groupBy("shard").agg(F.sum("part").alias("held")).collect():
            room[r["shard"]] -= r["held"]
        is_open = F.col("shard").isin(np.flatnonzero(room > 0).tolist())
        best = (parts.where(is_open).groupBy("team")
                .agg(F.max(F.struct("part", F.xxhash64("team", "shard"), "shard")).alias("best"))
                .select("team", F.col("best.part").alias("best_part"), F.col("best.shard").alias("to")))
        gain = saved(pieces.join(parts.select("team", "shard", "part"), ["team", "shard"]).join(best, "team")
                     .where((F.col("to") != F.col("shard")) & (F.col("best_part") >= F.col("part")))
                     .select("team", "start", "rows", "shard", "to"), "shard_wishes")
        flows = np.zeros((shards, shards))
        for r in gain.groupBy("shard", "to").agg(F.sum("rows").alias("rows")).collect():
            flows[r["shard"], r["to"]] = r["rows"]
        if not flows.any():
            return pieces
        admitted = F.array(*[F.lit(float(n)) for n in _admitted(flows, room)])
        ranked = running_total(gain.drop("shard"), ["to"], [F.desc("rows"), "team", "start"], "ahead", weight="rows")
        moves = ranked.where(F.col("ahead") < F.get(admitted, F.col("to"))).select("team", "start", "to")
        pieces = saved(pieces.join(moves, ["team", "start"], "left")
                       .select("team", "start", "rows", F.coalesce("to", "shard").alias("shard")), "shard_pieces")


def _seats(groups: dict[int, int], taken: list[int], target: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Open slots for whole groups: ``(loose, first, last, to, base)``.

    ``groups`` counts groups by their rows.  Groups ``first`` to ``last`` of
    ``loose`` rows each go to shard ``to``, from slot ``base`` on.  Large groups
    choose first and take the fullest shard that holds them.  ``taken``, the
    slots in use, is brought up to date.
    """
    seats = []
    for rows in sorted(groups, reverse=True):
        first = 0
        for s in sorted(range(len(target)), key=lambda s: target[s] - taken[s]):
            n = min(groups[rows] - first, (target[s] - taken[s]) // rows)
            if n > 0:
                seats.append((rows, first, first + n - 1, s, taken[s]))
                taken[s] += n * rows
                first += n
    return seats


def _plan(pieces: DataFrame, target: list[int]) -> tuple[DataFrame, list[int]]:
    """Where each piece's group goes, and how many slots that takes on each shard.

    Columns: ``team, start, home, size_there, ahead, stay, to, base``.  Of the
    ``size_there`` rows that a group has on shard ``home``, after ``ahead`` rows of
    larger groups, the first ``stay`` keep their slots; the others go to shard
    ``to`` from slot ``base`` on, or are split up if ``to`` is null.  A group that is
    still on several shards though one could hold it has ``home`` -1.
    """
    parts = pieces.groupBy("team", "shard").agg(F.sum("rows").alias("part"))
    spread = parts.groupBy("team").agg(F.count(F.lit(1)).alias("parts"), F.sum("part").alias("whole"))
    apart = (F.col("parts") > 1) & (F.col("whole") <= min(target))
    homes = saved(parts.join(spread, "team")
                  .select("team", "shard", "part", F.when(apart, -1).otherwise(F.col("shard")).alias("home")),
                  "shard_homes")
    units = homes.groupBy("team", "home").agg(F.sum("part").alias("size_there"))
    units = running_total(units, ["home"], [F.desc("size_there"), "team"], "ahead", weight="size_there")
    size = F.coalesce(F.get(F.array(*[F.lit(n).cast("long") for n in target]),
                            F.when(F.col("home") >= 0, F.col("home"))), F.lit(0))
    stay = (F.when(F.col("ahead") + F.col("size_there") <= size, F.col("size_there"))
            .when(F.col("ahead") == 0, size).otherwise(0))
    units = saved(units.withColumn("stay", stay).withColumn("loose", F.col("size_there") - F.col("stay")), "shard_units")
    taken = [0] * len(target)
    for r in units.where("stay > 0").groupBy("home").agg(F.sum("stay").alias("n")).collect():
        taken[r["home"]] = r["n"]
    loose = running_total(units.where("loose > 0"), ["loose"], ["team", "home"], "nth")
    groups = {r["loose"]: r["n"] for r in loose.groupBy("loose").agg(F.count(F.lit(1)).alias("n")).collect()}
    seats = pieces.sparkSession.createDataFrame(
        _seats(groups, taken, target), "size long, first long, last long, to int, base long")
    seated = (loose.join(F.broadcast(seats), (F.col("loose") == F.col("size")) & F.col("nth").between(
                  F.col("first"), F.col("last")))
              .select("team", "home", "to", (F.col("base") + (F.col("nth") - F.col("first")) * F.col("loose")).alias("base")))
    plan = units.drop("loose").join(seated, ["team", "home"], "left")
    return (pieces.join(homes.drop("part"), ["team", "shard"]).drop("shard", "rows").join(plan, ["team", "home"]), taken)


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row of ``docs (doc_id, text)``.

    ``size`` is the UTF-8 length of the text plus one and ``slot`` the place
    within the shard, gapless from 0.  Shard row counts differ by at most one.
    Equal texts are only split where no shard has room for all of them.
    A null text counts as empty; null and empty texts are not linked.  Repeated
    rows are separate documents with equal texts.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.crc32(text)).alias("team")),
                 "shard_rows")
    total = rows.count()
    target = [total // shards + (s < total % shards) for s in range(shards)]
    teams = rows.where("size > 1").groupBy("team").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    known = rows.join(teams, "team", "left").withColumn("copies", F.when(F.col("size") > 1, F.col("copies")))
    order = ["doc_id", "text_crc32", "row"]
    known = saved(known.withColumn("row", F.monotonically_increasing_id()), "shard_known")

    # Linked documents start spread evenly, then move together.
    linked = running_total(known.where("copies is not null"), [], order, "place")
    linked = saved(linked.withColumn("start", F.pmod("place", F.lit(shards)).cast("int")), "shard_linked")
    pieces = saved(linked.groupBy("team", "start").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("shard", F.col("start")), "shard_pieces")
    pieces = _propagate(pieces, int(total / shards * (1 + SLACK)), shards)
    plan, kept = _plan(pieces, target)
    settled = linked.drop("place").join(saved(plan, "shard_plan"), ["team", "start"])

    # A row's place within its group, and so its slot, follows from its place among the rows of its home.
    placed = running_total(settled, ["home"], [F.desc("size_there"), "team", *order], "place")
    within = F.col("place") - F.col("ahead")
    stays = within < F.col("stay")
    seated = saved(placed.withColumn("shard", F.when(stays, F.col("home")).otherwise(F.col("to")))
                   .withColumn("slot", F.when(stays, F.col("place")).otherwise(F.col("base") + within - F.col("stay"))),
                   "shard_seated")

    # Rows of groups that no shard could take whole, group by group, and then
    # the unlinked documents fill the open slots in order.
    columns = ["doc_id", "size", "text_crc32", "row"]
    rest = (seated.where("shard is null").select(*columns, "copies", "team")
            .union(known.where("copies is null").select(*columns, "copies", F.lit(None).cast("long"))))
    queue = running_total(rest, [], [F.desc("copies"), "team", *order], "turn")
    shard, slot, first = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s, n in enumerate(target):
        here = F.col("turn").between(first, first + n - kept[s] - 1)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("turn") - first + kept[s]).otherwise(slot)
        first += n - kept[s]
    return (seated.where("shard is not null").select("doc_id", "size", "text_crc32", "shard", "slot")
            .union(queue.select("doc_id", "size", "text_crc32", shard.alias("shard"), slot.alias("slot"))))
