"""Predictive models of run history. Each trains on the runs before a cutoff date and scores the rest."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    nanvl,
    struct,
    when,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.functions.dates import timestamp_ntz_literal
from lakeloom.operators.joins import splittable_join
from lakeloom.operators.ordered import with_running_aggregates
from lakeloom.operators.runs import (
    FIRST_LOAD,
    normalise_target_names,
    get_timed_loads,
    with_failed_flag,
)
from lakeloom.sources.scratch import materialise

# Pseudo-counts that smooth a table's failure rate and act as its prior when it has no history.
_PRIOR_FAILURES, _PRIOR_RUNS = 0.5, 4.0


def predict_load_times(
    runs: DataFrame, results: DataFrame, train_before: date
) -> DataFrame:
    """Return the actual and predicted seconds of each partition load in runs from `train_before` on.

    Load time is modelled as a fixed overhead, higher for a first load, plus a per-gigabyte cost that
    grows with the number of sources. Missing sizes are imputed with the table's training-set mean.
    """
    is_training = col("start_at") < timestamp_ntz_literal(train_before)
    run_features = normalise_target_names(runs).select(
        "run_id",
        "target_table",
        "start_at",
        coalesce_zero(array_size("upstream_sources")).alias("source_count"),
    )
    loads = get_timed_loads(run_features, results, "scanned_bytes").withColumn(
        "gigabytes", when(col("scanned_bytes") >= 0, col("scanned_bytes") / 1e9)
    )
    examples = materialise(loads)
    train_df = examples.filter(is_training)
    train_stats = train_df.agg(
        count("*").alias("rows"), avg("gigabytes").alias("size")
    ).first()
    mean_sizes = train_df.groupBy("target_table").agg(
        avg("gigabytes").alias("usual_size")
    )
    size_gb = coalesce("gigabytes", "usual_size", lit(train_stats.size or 0.0))
    features = [
        size_gb,
        size_gb * col("source_count"),
        (col("status") == FIRST_LOAD).cast("double"),
    ]
    # Residuals grow with duration, so weight for relative error. Imputed sizes get negligible weight.
    base_weight = when(col("gigabytes").isNull(), 1e-6).otherwise(1.0)
    weight = base_weight / greatest("elapsed_sec", lit(1.0)) ** 2
    enriched_df = splittable_join(examples, mean_sizes, ["target_table"], "left")
    prediction = lit(0.0)
    if train_stats.rows:
        regression = LinearRegression(
            labelCol="elapsed_sec", weightCol="weight", regParam=1e-6
        )
        prediction = _fit_linear_model(
            regression,
            enriched_df.filter(is_training).withColumn("weight", weight),
            features,
        )
    return enriched_df.filter(~is_training).select(
        "run_id",
        "seq",
        col("elapsed_sec").alias("actual_sec"),
        greatest(nanvl(prediction, lit(0.0)), lit(0.0)).alias("predicted_sec"),
    )


def predict_failures(
    runs: DataFrame, results: DataFrame, train_before: date
) -> DataFrame:
    """Return the outcome and predicted failure probability of each run from `train_before` on.

    The model is a logistic regression on two features, both as of the run's start: the table's
    historical failure rate and whether its most recently finished run failed.
    """
    is_training = col("start_at") < timestamp_ntz_literal(train_before)
    examples = materialise(_with_run_history(runs, results))
    train_df = examples.filter(is_training).withColumn(
        "label", col("failed").cast("double")
    )
    failure_rate = (col("failures") + _PRIOR_FAILURES) / (col("ended") + _PRIOR_RUNS)
    log_odds = log(failure_rate / (1 - failure_rate))
    features = [log_odds, coalesce("last.failed", lit(False)).cast("double")]
    # Training needs both classes; otherwise fall back to the table's smoothed failure rate.
    if 0 < (train_df.agg(avg("label")).first()[0] or 0) < 1:
        log_odds = _fit_linear_model(
            LogisticRegression(regParam=1e-3, tol=1e-4), train_df, features
        )
    probability = 1 / (1 + exp(-log_odds))
    return examples.filter(~is_training).select(
        "run_id", "failed", probability.alias("failure_risk")
    )


def _with_run_history(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Add to each run the outcomes of its table's runs that ended strictly before it started."""
    start_end_events = array(
        struct(col("start_at").alias("time"), lit(False).alias("is_end")),
        struct(greatest("start_at", "end_at").alias("time"), lit(True).alias("is_end")),
    )
    events = with_failed_flag(normalise_target_names(runs), results).select(
        "target_table", "run_id", "start_at", "failed", inline(start_end_events)
    )
    is_end = col("is_end")
    events_with_history = with_running_aggregates(
        events,
        "target_table",
        ["time", "is_end", "run_id"],
        sums={
            "ended": is_end.cast("int"),
            "failures": (is_end & col("failed")).cast("int"),
        },
        maxima={"last": when(is_end, struct("time", "run_id", "failed"))},
    )
    return events_with_history.filter(~is_end).select(
        "run_id", "start_at", "failed", "ended", "failures", "last"
    )


def _fit_linear_model(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column]
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression over the features."""
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    # Round for reproducibility: the least significant digits depend on task completion order.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (weight * feature for weight, feature in zip(weights, features)), lit(intercept)
    )
