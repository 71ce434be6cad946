"""The day on which each award was earned, for all years in one pass.

Every yearly metric is the largest of some running totals: of posts in a week,
a month, a year or at a site, or of things that count once, such as the sites a
member led at in a month.  Each day's posts become steps of these totals.  The
day a total first reaches a threshold is the day the award was earned, and later
posts cannot change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions import calendar
from muster.operators.core import count_if
from muster.plans.achievements import FEATURE_COLUMNS

EXTRA_SITES = "bd_ao_count_week_extra_year"
# Posts whose steps one task works out.  A day makes many steps, so the size of the days tells too little.
TASK_POSTS = 50_000


def metric_steps(metrics: set[str]) -> Column:
    """Steps that one member's posts of one day at one site add to ``metrics``.

    An array of ``(metric, scope, thing, amount)``.  Totals run within a
    ``scope``; a step with a ``thing`` counts only on the first day that its
    scope has it.
    """
    week, month, year = (F.col(c).cast("string") for c in ("week_monday", "month_start", "year_num"))
    site = F.coalesce(F.concat(F.lit("at "), F.col("ao_id")), F.lit("nowhere"))
    sums = {
        **{f"{name}_sum_{kind}_max": (scope, F.col(name))
           for name in ("bd", "q") for kind, scope in (("week", week), ("month", month))},
        **{f"{name}_sum_month_max": (month, F.col(name)) for name in ("qsource", "blackops")},
        **{f"{name}_sum_year": (year, F.col(name)) for name in ("bd", "q", "forge", "qsource", "blackops")},
        "bd_blackops_week_max": (week, F.col("any_bd") + F.col("blackops")),
        "bd_blackops_sum_year": (year, F.col("bd") + F.col("blackops")),
        "bd_sum_ao_max": (site, F.col("bd")),
    }
    once = {
        **{f"{name}_ao_count_{kind}": (scope, site, F.col(name)) for name in ("bd", "q")
           for kind, scope in (("week_max", week), ("month_max", month), ("year", year))},
        "q_ao_month_max": (month, site, F.col("any_q")),
        "forge_count": (year, site, F.col("forge")),
        "qsource_week_count": (year, week, F.col("qsource")),
        EXTRA_SITES: (year, F.concat_ws(" ", week, site), F.col("bd")),
    }

    def step(metric: str, scope: Column, thing: Column, amount: Column, counts: Column) -> Column:
        return F.when(counts > 0, F.struct(F.lit(metric).alias("metric"), scope.alias("scope"),
                                           thing.cast("string").alias("thing"), amount.cast("long").alias("amount")))

    steps = [step(m, scope, F.lit(None), n, n) for m, (scope, n) in sums.items() if m in metrics]
    steps += [step(m, scope, thing, F.lit(1), n) for m, (scope, thing, n) in once.items() if m in metrics]
    if EXTRA_SITES in metrics:      # The first site of a week is no extra one.
        steps.append(step(EXTRA_SITES, year, week, F.lit(-1), F.col("bd")))
    return F.array_compact(F.array(*steps))


def threshold_days(posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(pax_id, year, code, earned_on)``: the day a metric first reached each threshold of ``catalog``.

    Thresholds are at least 1; rules with unknown metrics grant nothing.
    """
    rules = catalog.where(F.col("metric").isNotNull()).select("code", "metric", "threshold")
    # The catalog has a fixed size; only the metrics it names are worked out.
    metrics = {row["metric"] for row in rules.select("metric").distinct().collect()} & {*FEATURE_COLUMNS, "bd_blackops_sum_year"}
    if not metrics:
        return posts.sparkSession.createDataFrame([], "pax_id string, year int, code string, earned_on date")
    standard = F.col("bd_flag") & F.col("ao_id").isNotNull()
    counted = {"bd": standard, "q": standard & F.col("q_flag"), "forge": standard & F.col("forge_flag"),
               "any_bd": F.col("bd_flag"), "any_q": F.col("bd_flag") & F.col("q_flag"),
               "qsource": F.col("qsource_flag"), "blackops": F.col("blackops_flag")}
    # All later steps keep to the member's partition, and tasks grow in number with the posts.
    tasks = posts.count() // TASK_POSTS + 1
    days = (posts.groupBy("pax_id", "year_num", "date", "week_monday", "ao_id")
            .agg(*[count_if(cond).alias(name) for name, cond in counted.items()])
            .withColumn("month_start", calendar.month_start(F.col("date"))).repartition(tasks, "pax_id"))
    taken = (days.select("pax_id", F.col("year_num").alias("year"), "date", F.inline(metric_steps(metrics)))
             .groupBy("pax_id", "year", "metric", "scope", "thing", F.when(F.col("thing").isNull(), F.col("date")).alias("day"))
             .agg(F.min("date").alias("date"), F.sum("amount").alias("sum"), F.max("amount").alias("once"))
             .withColumn("amount", F.when(F.col("thing").isNull(), F.col("sum")).otherwise(F.col("once"))))
    # The frame ends with the day, so posts of one day count together.
    so_far = Window.partitionBy("pax_id", "year", "metric", "scope").orderBy("date")
    return (taken.withColumn("total", F.sum("amount").over(so_far))
            .join(F.broadcast(rules), "metric").where(F.col("total") >= F.col("threshold"))
            .groupBy("pax_id", "year", "code").agg(F.min("date").alias("earned_on")))


def award_history(posts: DataFrame, catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every award of ``catalog`` that members earned in any year, the day, and whether ``ledger`` has it.

    An award that is both reached and tagged in a report counts from the earlier day.
    """
    tagged = (posts.where(F.col("report_id").isNotNull() & F.col("achievement").isNotNull())
              .groupBy("pax_id", F.col("year_num").alias("year"), F.col("achievement").alias("code"))
              .agg(F.min("date").alias("earned_on"))
              .join(F.broadcast(catalog.select("code").distinct()), "code", "left_semi"))
    earned = (threshold_days(posts, catalog).unionByName(tagged)
              .groupBy("pax_id", "year", "code").agg(F.min("earned_on").alias("earned_on")))
    granted = ledger.select("pax_id", "year", "code").distinct().withColumn("granted", F.lit(True))
    return (earned.join(granted, ["pax_id", "year", "code"], "left")
            .select("pax_id", "year", "code", "earned_on", F.coalesce("granted", F.lit(False)).alias("granted")))
