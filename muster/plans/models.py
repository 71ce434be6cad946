"""Learned scores: lapse risk per member and weekly posts per site.

Both models are trained with Spark ML on examples built from history
before the cutoff only.  Examples for several past cutoffs are generated by
exploding each (member or site, period) count to the cutoffs whose windows
it falls in -- a bounded fan-out per row, with no cartesian product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions import activity
from muster.session import ensure_checkpoint_dir

CUTOFF = dt.date(2023, 3, 26)
HORIZON_DAYS = 28
ACTIVE_DAYS = 56


def _dates_array(dates: list[dt.date]):
    return F.array(*[F.lit(d) for d in dates])


# ---------------------------------------------------------------- lapse risk

LAPSE_FEATURES = ["days_since", "posts_7", "posts_14", "posts_28", "posts_56",
                  "days_active_56", "leads_56", "history_posts"]


def _member_days(posts: DataFrame, cutoff: dt.date) -> DataFrame:
    return (posts.where(F.col("date") <= F.lit(cutoff))
            .groupBy("pax_id", "date").agg(F.count(F.lit(1)).alias("n"),
                                           F.count(F.when(F.col("q_flag"), 1)).alias("q")))


def lapse_examples(posts: DataFrame, cutoffs: list[dt.date], latest: dt.date) -> DataFrame:
    """Features per (member, cutoff) for members active in the 56 days up to it.

    ``label`` is 1 when the member has no post in the 28 days after the
    cutoff; it is null for cutoffs whose outcome lies after ``latest``.
    """
    days = _member_days(posts, latest)
    arr = _dates_array(cutoffs)
    d = F.col("date")
    window_rows = days.withColumn(
        "t", F.explode(F.filter(arr, lambda t: (d <= t) & (d > F.date_sub(t, ACTIVE_DAYS)))))
    age = F.datediff("t", "date")
    feats = window_rows.groupBy("pax_id", "t").agg(
        F.min(age).alias("days_since"),
        F.sum(F.when(age < 7, F.col("n")).otherwise(0)).alias("posts_7"),
        F.sum(F.when(age < 14, F.col("n")).otherwise(0)).alias("posts_14"),
        F.sum(F.when(age < 28, F.col("n")).otherwise(0)).alias("posts_28"),
        F.sum("n").alias("posts_56"),
        F.count(F.lit(1)).alias("days_active_56"),
        F.sum("q").alias("leads_56"))
    # One sum per cutoff and member, so no day is copied to the cutoffs after it.
    totals = F.array(*[F.struct(F.lit(t).alias("t"), F.sum(F.when(d <= F.lit(t), F.col("n"))).alias("history_posts"))
                       for t in cutoffs])
    history = days.groupBy("pax_id").agg(totals.alias("totals")).select("pax_id", F.inline("totals"))
    future = (days.withColumn("t", F.explode(F.filter(
        arr, lambda t: (d > t) & (d <= F.date_add(t, HORIZON_DAYS)))))
        .select("pax_id", "t").distinct().withColumn("came_back", F.lit(1)))
    ex = feats.join(history, ["pax_id", "t"], "left").join(future, ["pax_id", "t"], "left")
    known = F.date_add(F.col("t"), HORIZON_DAYS) <= F.lit(latest)
    label = F.when(known, F.when(F.col("came_back").isNull(), 1.0).otherwise(0.0))
    return ex.select("pax_id", "t", *[F.col(c).cast("double").alias(c) for c in LAPSE_FEATURES],
                     label.alias("label"))


def lapse_risk_scores(posts: DataFrame, cutoff: dt.date = CUTOFF, history_cutoffs: int = 26) -> DataFrame:
    """Risk that each recently active member posts nothing in the next 28 days."""
    past = [cutoff - dt.timedelta(days=7 * j) for j in range(4, 4 + history_cutoffs)]
    # Every pass of the fit reads the past examples, so they are worked out once.
    ensure_checkpoint_dir(posts.sparkSession)
    train = lapse_examples(posts, past, cutoff).where(F.col("label").isNotNull()).checkpoint()
    score = lapse_examples(posts, [cutoff], cutoff)
    assembler = VectorAssembler(inputCols=LAPSE_FEATURES, outputCol="features")
    # Logistic regression standardises the features itself.
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            standardization=True)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    # Scored by an expression, so the query does not carry the fitted model.
    fitted = model.stages[-1]
    logit = F.lit(float(fitted.intercept))
    for name, weight in zip(LAPSE_FEATURES, fitted.coefficients):
        logit = logit + F.col(name) * float(weight)
    return score.select("pax_id", (1 / (1 + F.exp(-logit))).alias("risk"))


# ------------------------------------------------------------ site forecast

FORECAST_FEATURES = ["mean_8", "mean_4", "last_1", "mean_52"]


def _site_weeks(posts: DataFrame, cutoff: dt.date) -> DataFrame:
    return (posts.where((F.col("date") <= F.lit(cutoff)) & F.col("ao_id").isNotNull()
                        & activity.is_regular_site(F.col("ao")))
            .groupBy("ao_id", "week_monday").agg(F.count(F.lit(1)).alias("n")))


def forecast_examples(weekly: DataFrame, origins: list[dt.date], latest: dt.date,
                      horizon_weeks: int = 4) -> DataFrame:
    """Features per (site, origin Sunday) and targets for the next weeks.

    Sites appear for an origin when they have a post in the 8 weeks ending
    at it.  ``target`` is null where the target week lies after ``latest``.
    """
    arr = _dates_array(origins)
    w = F.col("week_monday")
    feats_src = weekly.withColumn(
        "o", F.explode(F.filter(arr, lambda o: (w <= o) & (w > F.date_sub(o, 7 * 52)))))
    lw = (F.datediff(F.col("o"), F.col("week_monday")) + 1) / 7
    feats = feats_src.groupBy("ao_id", "o").agg(
        (F.sum(F.when(lw <= 8, F.col("n")).otherwise(0)) / 8.0).alias("mean_8"),
        (F.sum(F.when(lw <= 4, F.col("n")).otherwise(0)) / 4.0).alias("mean_4"),
        F.sum(F.when(lw <= 1, F.col("n")).otherwise(0)).cast("double").alias("last_1"),
        (F.sum("n") / 52.0).alias("mean_52"),
        F.count(F.when(lw <= 8, 1)).alias("active_8"))
    feats = feats.where(F.col("active_8") > 0).drop("active_8")
    horizons = feats.select("ao_id", "o", *FORECAST_FEATURES,
                            F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("h"))
    horizons = horizons.withColumn("week_monday", F.date_add(F.col("o"), F.col("h") * 7 - 6))
    targets = weekly.select("ao_id", "week_monday", F.col("n").alias("actual"))
    out = horizons.join(targets, ["ao_id", "week_monday"], "left")
    known = F.date_add(F.col("week_monday"), 6) <= F.lit(latest)
    return out.withColumn("target", F.when(known, F.coalesce("actual", F.lit(0)).cast("double")))


def site_attendance_forecast(posts: DataFrame, cutoff: dt.date = CUTOFF,
                             history_weeks: int = 52) -> DataFrame:
    """Weekly posts forecast per regular site for the four weeks after ``cutoff``.

    A linear model on recent means is fitted on past origins; it is kept
    only if it beats the 8-week mean on the most recent past origins
    (a back-test before the cutoff), otherwise the 8-week mean is used.
    """
    weekly = _site_weeks(posts, cutoff)
    origins = [cutoff - dt.timedelta(days=7 * j) for j in range(0, history_weeks + 1)]
    ex = forecast_examples(weekly, origins, cutoff)
    labelled = ex.where(F.col("target").isNotNull())
    backtest_from = cutoff - dt.timedelta(days=7 * 8)
    train = labelled.where(F.col("o") < F.lit(backtest_from))
    valid = labelled.where(F.col("o") >= F.lit(backtest_from))
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="target", regParam=0.01,
                          elasticNetParam=0.0, loss="huber")
    pipeline = Pipeline(stages=[assembler, lr])
    use_model = False
    model = None
    if train.limit(1).count() > 0:
        model = pipeline.fit(train)
        check = model.transform(valid).select(
            F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("target")).alias("e_model"),
            F.abs(F.col("mean_8") - F.col("target")).alias("e_base"))
        errs = check.agg(F.avg("e_model"), F.avg("e_base")).first()
        use_model = errs[0] is not None and errs[1] is not None and errs[0] < errs[1]
    current = ex.where(F.col("o") == F.lit(cutoff))
    if use_model:
        pred = model.transform(current).withColumn(
            "forecast", F.greatest(F.col("prediction"), F.lit(0.0)))
    else:
        pred = current.withColumn("forecast", F.col("mean_8"))
    return pred.select("ao_id", "week_monday", F.col("forecast").cast("double"))
