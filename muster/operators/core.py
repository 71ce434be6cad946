"""Reusable DataFrame operators built from Spark's own aggregates and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   newest: bool = True) -> DataFrame:
    """Keep one row per key: the one with the greatest (or least) ``order_col``.

    A single hash aggregate with map-side partial aggregation: each task
    keeps only the best row per key it has seen before the shuffle, so
    re-delivered copies of a hot key collapse before they are exchanged.
    Ties on ``order_col`` are resolved by the remaining columns, so the
    result is deterministic whatever the input order.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    agg = F.max(packed) if newest else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *others]])
            .select(*df.columns))


def top_per_group(df: DataFrame, keys: Sequence[str], value: str, label: str,
                  value_alias: str | None = None, label_alias: str | None = None) -> DataFrame:
    """Per group, the ``label`` with the largest ``value``; ties -> smallest label.

    Expressed as ``min(struct(-value, label))``, a partial aggregate that
    needs neither a sort nor a window.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(label).alias("label")))
    return (df.groupBy(*keys).agg(best.alias("_top"))
            .select(*keys,
                    (-F.col("_top.neg")).alias(value_alias or value),
                    F.col("_top.label").alias(label_alias or label)))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_minus_one(num: Column, den: Column) -> Column:
    return safe_ratio(num, den) - F.lit(1.0)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a BIGINT (0 when none)."""
    return F.count(F.when(cond, F.lit(1)))


def distinct_if(cond: Column, value: Column) -> Column:
    """Number of distinct non-null ``value`` among rows where ``cond`` holds."""
    return F.count_distinct(F.when(cond, value))


def validated_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                   validate: str = "m:1") -> DataFrame:
    """Join that fails unless the keys have the declared cardinality.

    ``"m:1"`` requires unique keys on the right, ``"1:1"`` on both sides.
    The check is part of the join's own plan: each checked side is grouped by
    the keys it is joined on, so it is shuffled once, and the job that runs the
    join stops at a repeated key.  Where Spark drops the join because nothing of a
    checked side is used, repeats there could not have changed the result.
    """
    if validate not in ("m:1", "1:1"):
        raise ValueError(f"unknown validation {validate!r}")

    def unique(df: DataFrame, side: str) -> DataFrame:
        others = [c for c in df.columns if c not in on]
        repeated = F.concat(F.lit(f"{side} join keys {list(on)} repeat: "), F.to_json(F.struct(*on)))
        return (df.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"), *[F.any_value(c).alias(c) for c in others])
                .where(F.when(F.col("_n") > 1, F.raise_error(repeated).cast("boolean")).otherwise(True))
                .select(*df.columns))

    return (unique(left, "left") if validate == "1:1" else left).join(unique(right, "right"), list(on), how)
