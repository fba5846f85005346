"""Predict the probability that a report is bad from only its device, network, server and time of day.

Each categorical feature is target-encoded as the smoothed log-odds of a bad report, then passed to a logistic
regression. The encodings are stored as tables and applied with joins, so they scale to any number of devices.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, log1p, pmod

from relayscope.functions.aggregates import count_records, sum_columns
from relayscope.functions.clock import HOUR, day_start, hour_of_day, time_slot
from relayscope.functions.fields import text_or_empty
from relayscope.learning.logistic import LogisticModel
from relayscope.scratch import materialize, materialize_measuring, scratch_scope
from relayscope.sinks.tables import resolve_output_folder, replace_table
from relayscope.sources.layouts import SEPARATOR
from relayscope.sources.tables import read_history

CONTEXT_FEATURES = {
    "device": ("peer_id",),
    "client": ("app_id", "client_type"),
    "label": ("isp_label",),
    "server": ("relay_ip",),
    "site": ("room",),
    "networks": ("public_ip_isp", "server_ip_isp"),
    "route": ("public_ip_isp", "room"),
    "daytime": ("hour_of_day",),
}

# Smoothing strength: at this many records, a category's bad-record ratio has the same weight as the global prior.
_PRIOR_RECORDS = 20

# Training rows are encoded with out-of-fold statistics to prevent target leakage.
# Folds are assigned by time bucket, because reports from the same session or outage are near duplicates.
_FOLDS = 5
_FOLD_SECONDS = 6 * HOUR

_ENCODING_SCHEMA = "circumstance string, value string, shift double"


def _with_context_features(history: DataFrame) -> DataFrame:
    features = {
        name: concat_ws(SEPARATOR, *map(text_or_empty, cols))
        for name, cols in CONTEXT_FEATURES.items()
    }
    return history.withColumn(
        "hour_of_day", hour_of_day("written_at").cast("string")
    ).withColumns(features)


def _log_odds_shift(total: Column, bad: Column, prior: float) -> Column:
    """Return the smoothed log-odds of a bad record for these counts, relative to the log-odds of the prior."""
    scaled_bad = bad / (_PRIOR_RECORDS * prior)
    scaled_good = (total - bad) / (_PRIOR_RECORDS * (1 - prior))
    return (log1p(scaled_bad) - log1p(scaled_good)).alias("shift")


def _target_encode(df: DataFrame, encodings: DataFrame, *join_keys: str) -> DataFrame:
    """Replace each feature column with its log-odds shift, or 0 for an unseen category."""
    for name in CONTEXT_FEATURES:
        lookup = encodings.filter(col("circumstance") == name).select(
            col("value").alias(name), *join_keys, "shift"
        )
        df = (
            df.join(lookup, [name, *join_keys], "left")
            .withColumn(name, coalesce("shift", lit(0.0)))
            .drop("shift")
        )
    return df


def train_risk_model(history: DataFrame, model_dir: str) -> None:
    """Train the model on stored records with a parseable send rate and save it."""
    fold = pmod(time_slot("written_at", _FOLD_SECONDS), _FOLDS)
    examples, metrics = materialize_measuring(
        _with_context_features(history)
        .groupBy(fold.alias("fold"), *CONTEXT_FEATURES)
        .agg(*count_records()),
        bad_share=(F.sum("bad_records") + 1) / (F.sum("records") + 2),
    )
    prior = metrics["bad_share"] or 0.5
    count_cols = ("records", "bad_records")
    key_cols = ("circumstance", "value")
    out_of_fold_counts = (
        F.sum(name).over(Window.partitionBy(*key_cols)) - col(name)
        for name in count_cols
    )
    fold_encodings = materialize(
        examples.unpivot(["fold", *count_cols], list(CONTEXT_FEATURES), *key_cols)
        .groupBy(*key_cols, "fold")
        .agg(*sum_columns(*count_cols))
        .select("*", _log_odds_shift(*out_of_fold_counts, prior))
    )
    replace_table(
        fold_encodings.groupBy(*key_cols).agg(
            _log_odds_shift(*map(F.sum, count_cols), prior)
        ),
        f"{model_dir}/shifts",
    )
    encoded = _target_encode(examples, fold_encodings, "fold")
    LogisticModel.fit(encoded, list(CONTEXT_FEATURES), penalty=0.02).save(
        history.sparkSession, model_dir
    )


def score_risk(history: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``risk`` column to stored records using a saved model. Unseen categories fall back to the prior."""
    spark = history.sparkSession
    model = LogisticModel.load(spark, model_dir)
    encodings = spark.read.schema(_ENCODING_SCHEMA).parquet(f"{model_dir}/shifts")
    return _target_encode(_with_context_features(history), encodings).select(
        *history.columns, model.probability().alias("risk")
    )


def predict_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a bad-report classifier on all but the last day, save it as ``risk_model`` and score the last day."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/risk_model"
    history = read_history(spark, data_dir).filter(col("rate").isNotNull())
    is_holdout = col("written_at") >= day_start(
        history.agg(F.max("utc_day")).first()[0]
    )
    with scratch_scope(spark):
        train_risk_model(history.filter(~is_holdout), model_dir)
    return score_risk(history.filter(is_holdout), model_dir).select(
        "row_key", "bad", "risk"
    )
