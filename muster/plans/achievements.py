"""Yearly member metrics, achievement rules and the award ledger.

All metrics of one award year read only that year's partition of the
master table.  The week, month and year grains of standard posts derive
from one base aggregate at (member, week, month, site) grain, and every
metric is a partial aggregate keyed by member, so shuffles carry partial
aggregates rather than posts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions import calendar
from muster.operators.core import count_if, top_per_group

DEFAULT_YEAR = 2022

FEATURE_COLUMNS = [
    "bd_sum_week_max", "q_sum_week_max", "bd_ao_count_week_max", "q_ao_count_week_max",
    "bd_sum_month_max", "q_sum_month_max", "bd_ao_count_month_max", "q_ao_count_month_max",
    "bd_ao_count_week_extra_year", "qsource_week_count", "bd_blackops_week_max",
    "qsource_sum_month_max", "blackops_sum_month_max", "q_ao_month_max",
    "bd_sum_year", "q_sum_year", "forge_sum_year", "bd_ao_count_year", "q_ao_count_year",
    "forge_count", "qsource_sum_year", "blackops_sum_year", "bd_sum_ao_max",
]


def year_posts(posts: DataFrame, year: int) -> DataFrame:
    """Posts dated in calendar year ``year``.

    The ``year_num`` test prunes the master's year partitions; the date
    range skips row groups of the date-sorted files.
    """
    return posts.where((F.col("year_num") == year)
                       & F.col("date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


def standard_base(posts: DataFrame, year: int) -> DataFrame:
    """Standard posts at known sites, counted per (member, week, month, site)."""
    std = year_posts(posts, year).where(F.col("bd_flag") & F.col("ao_id").isNotNull())
    return (std.withColumn("month_start", calendar.month_start(F.col("date")))
            .groupBy("pax_id", "week_monday", "month_start", "ao_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 count_if(F.col("q_flag")).alias("q"),
                 count_if(F.col("forge_flag")).alias("f")))


def _grain(base: DataFrame, key: str | None, period: str, year: int) -> DataFrame:
    keys = ["pax_id"] + ([key] if key else [])
    aggs = [F.sum("n").cast("long").alias("bd_sum"),
            F.sum("q").cast("long").alias("q_sum"),
            F.count_distinct("ao_id").alias("bd_ao_count"),
            F.count_distinct(F.when(F.col("q") > 0, F.col("ao_id"))).alias("q_ao_count")]
    if key is None:
        aggs += [F.sum("f").cast("long").alias("forge_sum"),
                 F.count_distinct(F.when(F.col("f") > 0, F.col("ao_id"))).alias("forge_count")]
    out = base.groupBy(*keys).agg(*aggs)
    start = F.col(key) if key else F.lit(dt.date(year, 1, 1))
    out = out.withColumn("period", F.lit(period)).withColumn("period_start", start)
    if key is not None:
        out = (out.withColumn("forge_sum", F.lit(None).cast("long"))
               .withColumn("forge_count", F.lit(None).cast("long")))
    return out.select("pax_id", "period", "period_start", "bd_sum", "q_sum", "bd_ao_count",
                      "q_ao_count", "forge_sum", "forge_count")


def member_site_period_counts(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Standard posts and leads per member per week, month and year."""
    base = standard_base(posts, year)
    return (_grain(base, "week_monday", "week", year)
            .unionByName(_grain(base, "month_start", "month", year))
            .unionByName(_grain(base, None, "year", year)))


def member_period_peaks(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Best week and best month of each metric, each taken on its own."""
    base = standard_base(posts, year)
    week = _grain(base, "week_monday", "week", year)
    month = _grain(base, "month_start", "month", year)
    metrics = ["bd_sum", "q_sum", "bd_ao_count", "q_ao_count"]
    wk = week.groupBy("pax_id").agg(*[F.max(m).alias(f"{m}_week_max") for m in metrics])
    mo = month.groupBy("pax_id").agg(*[F.max(m).alias(f"{m}_month_max") for m in metrics])
    return wk.join(mo, "pax_id", "left")


def travel_bonus(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sum over the year's weeks of (sites attended - 1)."""
    week = _grain(standard_base(posts, year), "week_monday", "week", year)
    return week.groupBy("pax_id").agg(
        F.sum(F.col("bd_ao_count") - 1).cast("long").alias("bd_ao_count_week_extra_year"))


def study_weeks(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct ISO weeks of the year with a study-session post."""
    return (year_posts(posts, year).where(F.col("qsource_flag"))
            .groupBy("pax_id").agg(F.count_distinct("week_monday").alias("qsource_week_count")))


def peak_week_posts(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Largest weekly count of standard plus blackops posts."""
    weekly = (year_posts(posts, year).groupBy("pax_id", "week_monday")
              .agg((count_if(F.col("bd_flag")) + count_if(F.col("blackops_flag"))).alias("v")))
    return weekly.groupBy("pax_id").agg(F.max("v").cast("long").alias("bd_blackops_week_max"))


def peak_month_special(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Busiest month for study sessions and for blackops sessions."""
    monthly = (year_posts(posts, year)
               .groupBy("pax_id", calendar.month_start(F.col("date")).alias("m"))
               .agg(count_if(F.col("qsource_flag")).alias("qs"),
                    count_if(F.col("blackops_flag")).alias("bo")))
    return monthly.groupBy("pax_id").agg(
        F.max("qs").cast("long").alias("qsource_sum_month_max"),
        F.max("bo").cast("long").alias("blackops_sum_month_max"))


def peak_month_sites_led(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Most distinct sites led (standard sessions) within one month."""
    led = year_posts(posts, year).where(F.col("q_flag") & F.col("bd_flag"))
    monthly = (led.groupBy("pax_id", calendar.month_start(F.col("date")).alias("m"))
               .agg((F.count_distinct("ao_id")
                     + F.max(F.when(F.col("ao_id").isNull(), 1).otherwise(0))).alias("sites")))
    return monthly.groupBy("pax_id").agg(F.max("sites").cast("long").alias("q_ao_month_max"))


def annual_totals(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Yearly totals per member; zeros where nothing counts."""
    yp = year_posts(posts, year)
    std = F.col("bd_flag") & F.col("ao_id").isNotNull()
    lead = std & F.col("q_flag")
    forge = std & F.col("forge_flag")
    out = yp.groupBy("pax_id").agg(
        count_if(std).alias("bd_sum_year"),
        count_if(lead).alias("q_sum_year"),
        count_if(forge).alias("forge_sum_year"),
        F.count_distinct(F.when(std, F.col("ao_id"))).alias("bd_ao_count_year"),
        F.count_distinct(F.when(lead, F.col("ao_id"))).alias("q_ao_count_year"),
        F.count_distinct(F.when(forge, F.col("ao_id"))).alias("forge_count"),
        count_if(F.col("qsource_flag")).alias("qsource_sum_year"),
        count_if(F.col("blackops_flag")).alias("blackops_sum_year"))
    return out.withColumn("bd_blackops_sum_year", F.col("bd_sum_year") + F.col("blackops_sum_year"))


def peak_site_posts(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Most standard posts at one site, with that site (smallest id on ties)."""
    std = year_posts(posts, year).where(F.col("bd_flag") & F.col("ao_id").isNotNull())
    per_site = std.groupBy("pax_id", "ao_id").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(per_site, ["pax_id"], "n", "ao_id", "bd_sum_ao_max", "top_ao_id")


def member_features(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """All yearly metrics of every member with a post in the year; missing -> 0.

    One scan counts posts per member, week, month and site.  These counts go
    to their member's partition once, where each adds to its week, its month
    and the year.
    """
    standard = F.col("bd_flag") & F.col("ao_id").isNotNull()
    counted = {"bd": standard, "q": standard & F.col("q_flag"), "forge": standard & F.col("forge_flag"),
               "any_bd": F.col("bd_flag"), "any_q": F.col("bd_flag") & F.col("q_flag"),
               "qsource": F.col("qsource_flag"), "blackops": F.col("blackops_flag")}
    cells = (year_posts(posts, year)
             .groupBy("pax_id", "week_monday", calendar.month_start(F.col("date")).alias("month_start"), "ao_id")
             .agg(F.min("pax").alias("pax"), *[count_if(cond).alias(name) for name, cond in counted.items()])
             .repartition("pax_id"))
    spans = F.array(*[F.struct(F.lit(kind).alias("kind"), start.alias("start")) for kind, start in (
        ("week", F.col("week_monday")), ("month", F.col("month_start")), ("year", F.lit(None).cast("date")))])
    sums = [F.min("pax").alias("pax"), *[F.sum(name).alias(name) for name in counted]]
    sites = (cells.select("pax_id", "pax", "ao_id", *counted, F.explode(spans).alias("span"))
             .groupBy("pax_id", "span", "ao_id").agg(*sums))
    periods = sites.groupBy("pax_id", "span").agg(
        *sums, F.max("bd").alias("top_site"),
        *[count_if(F.col(name) > 0).alias(f"{name}_sites") for name in ("bd", "q", "forge", "any_q")])

    def peak(kind: str, value: str) -> Column:
        return F.max(F.when(F.col("span.kind") == kind, F.expr(value)))

    week = F.col("span.kind") == "week"
    metrics = {
        **{f"{name}_sum_{kind}_max": peak(kind, name) for name in ("bd", "q") for kind in ("week", "month")},
        **{f"{name}_ao_count_{kind}_max": peak(kind, f"{name}_sites")
           for name in ("bd", "q") for kind in ("week", "month")},
        "bd_ao_count_week_extra_year": F.sum(F.when(week & (F.col("bd_sites") > 0), F.col("bd_sites") - 1)),
        "qsource_week_count": count_if(week & (F.col("qsource") > 0)),
        "bd_blackops_week_max": peak("week", "any_bd + blackops"),
        "qsource_sum_month_max": peak("month", "qsource"),
        "blackops_sum_month_max": peak("month", "blackops"),
        "q_ao_month_max": peak("month", "any_q_sites"),
        **{f"{name}_sum_year": peak("year", name) for name in ("bd", "q", "forge", "qsource", "blackops")},
        "bd_ao_count_year": peak("year", "bd_sites"),
        "q_ao_count_year": peak("year", "q_sites"),
        "forge_count": peak("year", "forge_sites"),
        "bd_sum_ao_max": peak("year", "top_site"),
        "bd_blackops_sum_year": peak("year", "bd + blackops"),
    }
    return periods.groupBy("pax_id").agg(
        F.min("pax").alias("pax"),
        *[F.coalesce(metrics[name], F.lit(0)).cast("long").alias(name)
          for name in (*FEATURE_COLUMNS, "bd_blackops_sum_year")])


def metric_values(features: DataFrame) -> DataFrame:
    """One row ``(pax_id, metric, value)`` per member and metric."""
    metric_cols = [c for c in features.columns if c not in ("pax_id", "pax")]
    return features.select("pax_id", *[F.col(c).cast("long").alias(c) for c in metric_cols]) \
        .unpivot("pax_id", metric_cols, "metric", "value")


def threshold_achievements(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """(member, code) where the catalog's metric reaches its threshold."""
    rules = catalog.where(F.col("metric").isNotNull()).select("code", "metric", "threshold")
    return (metric_values(features).join(F.broadcast(rules), "metric", "inner")
            .where(F.col("value") >= F.col("threshold"))
            .select("pax_id", "code").distinct())


def next_awards(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per member and metric above 0: the award with the lowest threshold not yet reached, and what is missing."""
    rules = catalog.where(F.col("metric").isNotNull() & F.col("threshold").isNotNull())
    ahead = (metric_values(features).join(F.broadcast(rules.select("metric", "threshold", "position", "code")), "metric")
             .where((F.col("value") > 0) & (F.col("value") < F.col("threshold"))))
    return (ahead.groupBy("pax_id", "metric", "value").agg(F.min(F.struct("threshold", "position", "code")).alias("next"))
            .select("pax_id", "metric", "next.code", "value",
                    (F.col("next.threshold") - F.col("value")).cast("long").alias("missing")))


def manual_achievements(posts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """(member, tag) for attendees of reports tagged with an achievement."""
    tagged = year_posts(posts, year).where(F.col("report_id").isNotNull()
                                           & F.col("achievement").isNotNull())
    return tagged.select("pax_id", F.col("achievement").alias("code")).distinct()


def hand_tag_codes(catalog: DataFrame) -> list[str]:
    """Codes of hand-tagged awards, in catalog order (the catalog is fixed size)."""
    rows = catalog.where(F.col("metric").isNull()).orderBy("position").select("code").collect()
    return [r["code"] for r in rows]


def manual_tag_pivot(manual: DataFrame, codes: list[str]) -> DataFrame:
    """One row per member, one true-or-null column per hand-tagged code."""
    kept = manual.where(F.col("code").isin(*codes)) if codes else manual.where(F.lit(False))
    return (kept.groupBy("pax_id").pivot("code", codes)
            .agg(F.max(F.lit(True))).select("pax_id", *codes))


def earned_awards(threshold: DataFrame, manual: DataFrame) -> DataFrame:
    return threshold.unionByName(manual).distinct()


def pending_awards(earned: DataFrame, catalog: DataFrame, ledger: DataFrame,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """Earned catalog awards not yet granted for this year."""
    granted = ledger.where(F.col("year") == year).select("pax_id", "code")
    codes = catalog.select("code", "position")
    return (earned.join(F.broadcast(codes), "code", "inner")
            .join(granted, ["pax_id", "code"], "left_anti")
            .select("pax_id", "code", "position"))


def award_ordinals(pending: DataFrame, ledger: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Running award number: earlier grants this year + rank in catalog order."""
    prior = (ledger.where(F.col("year") == year).groupBy("pax_id")
             .agg(F.count_distinct("code").alias("prior")))
    w = Window.partitionBy("pax_id").orderBy("position", "code")
    return (pending.join(prior, "pax_id", "left")
            .select("pax_id", "code",
                    (F.coalesce("prior", F.lit(0)) + F.row_number().over(w)).cast("int")
                    .alias("ordinal")))


def award_messages(ordinals: DataFrame, catalog: DataFrame, channel: str = "achievements") -> DataFrame:
    """One announcement row per new award."""
    info = catalog.select("code", "name", "verb")
    text = F.concat(F.lit("Congratulations <@"), F.col("pax_id"), F.lit(">! You earned "),
                    F.col("name"), F.lit(" for "), F.col("verb"),
                    F.lit(". That is achievement number "), F.col("ordinal").cast("string"),
                    F.lit(" for you this year."))
    return (ordinals.join(F.broadcast(info), "code", "inner")
            .select(F.lit("award").alias("kind"), F.lit(channel).alias("recipient"),
                    "pax_id", "code", text.alias("text"), F.lit("fire").alias("reaction")))


def award_run_summary(ordinals: DataFrame, earned: DataFrame, catalog: DataFrame) -> DataFrame:
    """Awards granted, members awarded, earned pairs dropped as not in the catalog."""
    unknown = earned.join(catalog.select("code"), "code", "left_anti").select("pax_id", "code")
    tagged = (ordinals.select(F.lit("a").alias("k"), "pax_id", "code")
              .unionByName(unknown.select(F.lit("u").alias("k"), "pax_id", "code")))
    return tagged.agg(
        F.count(F.when(F.col("k") == "a", 1)).alias("awards"),
        F.count_distinct(F.when(F.col("k") == "a", F.col("pax_id"))).alias("members"),
        F.count_distinct(F.when(F.col("k") == "u", F.concat_ws("\u0000", "pax_id", "code")))
        .alias("unknown_codes"))


def ledger_anomalies(ledger: DataFrame, catalog: DataFrame, member_ids: DataFrame) -> DataFrame:
    """Ledger groups that repeat, name unknown codes or name unknown members."""
    groups = ledger.groupBy("pax_id", "year", "code").agg(F.count(F.lit(1)).alias("ledger_rows"))
    codes = catalog.select("code", F.lit(True).alias("_in_catalog"))
    ids = member_ids.select(F.col("id").alias("pax_id")).distinct().withColumn("_known", F.lit(True))
    out = (groups.join(F.broadcast(codes), "code", "left").join(ids, "pax_id", "left")
           .select("pax_id", "year", "code", "ledger_rows",
                   (F.col("ledger_rows") > 1).alias("repeated"),
                   F.col("_in_catalog").isNull().alias("not_in_catalog"),
                   F.col("_known").isNull().alias("unknown_member")))
    return out.where(F.col("repeated") | F.col("not_in_catalog") | F.col("unknown_member"))


def award_counts_by_code(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Members holding each code per year, with the catalog name and first grant."""
    counts = ledger.groupBy("year", "code").agg(
        F.count_distinct("pax_id").alias("members"), F.min("granted_at").alias("first_granted"))
    return (counts.join(F.broadcast(catalog.select("code", "name")), "code", "left")
            .select("year", "code", "name", "members", "first_granted"))
