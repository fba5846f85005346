"""Predict the probability that a session's next report is bad from its most recent send rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    rint,
    row_number,
    struct,
    unix_micros,
    when,
)

from relayscope.functions.aggregates import count_records
from relayscope.functions.clock import MICROS_PER_SECOND, MINUTE
from relayscope.functions.fields import clamp_rate
from relayscope.learning.logistic import LogisticModel
from relayscope.operators.sequences import with_lag_columns
from relayscope.operators.skew import arrival_slot
from relayscope.plans.sessions import EVENT_ORDER, event_slot, filter_session_records
from relayscope.scratch import materialize_measuring
from relayscope.sinks.tables import BatchLog, resolve_output_folder
from relayscope.sources.layouts import PUBLISH
from relayscope.sources.messages import (
    ARRIVAL_ORDER,
    SESSION_KEYS,
    Logs,
    select_report_summary,
)
from relayscope.sources.tables import read_history
from relayscope.streaming.job import MicroBatchJob
from relayscope.streaming.replay import replay
from relayscope.streaming.state import MicroBatch

# Lookback window for a prediction: the maximum number of reports (including the current one) and their maximum age.
_LOOKBACK_REPORTS = 3
_LOOKBACK_MICROS = 30 * MINUTE * MICROS_PER_SECOND

RISK_SCHEMA = "msg_id bigint, peer_id string, session_id string, risk double"
_RECENT_SCHEMA = (
    "peer_id string, session_id string, arrived_at timestamp, msg_id bigint, rate float"
)


def _reading_struct(time_col: str) -> Column:
    return struct(
        unix_micros(time_col).alias("at"), clamp_rate(col("rate")).alias("rate")
    )


def _build_features(readings: Sequence[Column]) -> dict[str, Column]:
    """Build the feature columns from a session's readings, ordered latest first."""
    latest = readings[0]
    rates = [
        when(latest["at"] - reading["at"] <= _LOOKBACK_MICROS, reading["rate"])
        for reading in readings
    ]
    mean = sum(coalesce(rate, lit(0)) for rate in rates) / sum(
        rate.isNotNull().cast("int") for rate in rates
    )
    return {
        "latest": latest["rate"],
        "mean": mean,
        "highest": greatest(*rates),
        "lowest": least(*rates),
    }


def train_next_report_model(history: DataFrame) -> LogisticModel:
    """Fit a logistic regression that predicts whether a record is bad from the preceding records in its session."""
    records = (
        filter_session_records(history)
        .filter(col("rate").isNotNull())
        .select(*SESSION_KEYS, *EVENT_ORDER, "rate", "bad")
    )
    features = _build_features(
        [col(f"previous_{i + 1}") for i in range(_LOOKBACK_REPORTS)]
    )
    # Rounding to two decimals bounds the number of distinct examples, so fitting cost is independent of history size.
    examples = (
        with_lag_columns(
            records,
            SESSION_KEYS,
            EVENT_ORDER,
            event_slot(),
            _reading_struct("event_time"),
            _LOOKBACK_REPORTS,
        )
        .filter(col("previous_1").isNotNull())
        .groupBy(
            *(
                (rint(feature * 100) / 100).alias(name)
                for name, feature in features.items()
            )
        )
        .agg(*count_records())
    )
    return LogisticModel.fit(examples, list(features), penalty=0.001)


class NextReportRisk(MicroBatchJob):
    """Append a score for every incoming report to ``risks``, keeping each active session's latest reports in state.

    Reports with the latest timestamp are deferred to a later batch, because a report with the same timestamp and a
    lower id may still arrive.
    """

    logs = (PUBLISH,)

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str):
        super().__init__(spark, output_dir)
        self.model = LogisticModel.load(spark, model_dir)
        self.risks = BatchLog(spark, f"{output_dir}/risks", RISK_SCHEMA)

    def process(self, batch: MicroBatch) -> None:
        parsed = select_report_summary(Logs.split(batch.messages).publish)
        incoming = parsed.select(
            *SESSION_KEYS, *ARRIVAL_ORDER, col("send_rate").alias("rate")
        ).dropna()
        unscored, metrics = materialize_measuring(
            incoming.unionByName(batch.carried("held", _RECENT_SCHEMA)),
            newest=unix_micros(F.max("arrived_at")),
        )
        is_latest = unix_micros("arrived_at") == lit(
            batch.advance("clock", metrics["newest"])
        )
        self.concurrently(
            lambda: self._score(batch, unscored.filter(~is_latest)),
            lambda: batch.carry("held", unscored.filter(is_latest)),
        )

    def flush(self, batch: MicroBatch) -> None:
        self._score(batch, batch.carried("held", _RECENT_SCHEMA))

    def _score(self, batch: MicroBatch, new_reports: DataFrame) -> None:
        num_lags = _LOOKBACK_REPORTS - 1
        scored = batch.carried("reports", _RECENT_SCHEMA)
        reports = new_reports.withColumn("is_new", lit(True)).unionByName(
            scored, allowMissingColumns=True
        )
        reading = _reading_struct("arrived_at")
        risks = (
            with_lag_columns(
                reports,
                SESSION_KEYS,
                ARRIVAL_ORDER,
                arrival_slot(new_reports),
                reading,
                num_lags,
            )
            .filter("is_new")
            .withColumns(
                _build_features(
                    [reading, *(col(f"previous_{i + 1}") for i in range(num_lags))]
                )
            )
            .select("msg_id", *SESSION_KEYS, self.model.probability().alias("risk"))
        )
        latest_first = Window.partitionBy(*SESSION_KEYS).orderBy(
            *map(desc, ARRIVAL_ORDER)
        )
        recent = (
            reports.filter(
                unix_micros("arrived_at")
                >= lit(batch.notes["clock"]) - _LOOKBACK_MICROS
            )
            .withColumn("age", row_number().over(latest_first))
            .filter(col("age") <= num_lags)
            .drop("age", "is_new")
        )
        self.concurrently(
            lambda: self.risks.write(risks, batch.id),
            lambda: batch.carry("reports", recent),
        )

    def result(self) -> DataFrame:
        return self.risks.read()


def predict_next_report_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train ``next_report_model`` on historical sessions, then replay the device reports and score each one."""
    output_path = resolve_output_folder(spark, output_dir)
    model_dir = f"{output_path}/next_report_model"
    train_next_report_model(read_history(spark, data_dir)).save(spark, model_dir)
    return replay(NextReportRisk(spark, output_path, model_dir), data_dir)
