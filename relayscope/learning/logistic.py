"""Logistic regression model trained with MLlib and scored as a native column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, expr, lit

from relayscope import files
from relayscope.scratch import materialize, scratch_scope


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, features: Sequence[str], penalty: float
    ) -> "LogisticModel":
        """Fit on aggregated rows, each representing ``records`` observations of which ``bad_records`` are positive."""
        training_df = examples.select(
            array(*features).cast("array<double>").alias("point"),
            "records",
            "bad_records",
        )
        # Add one pseudo-observation per class at the origin, so the fit is defined even if a class or both are absent.
        origin = lit([0.0] * len(features))
        smoothing_df = examples.sparkSession.range(1, numPartitions=1).select(
            origin, lit(2), lit(1)
        )
        weighted_labels = expr(
            "stack(2, 1D, bad_records, 0D, records - bad_records) AS (label, weight)"
        )
        with scratch_scope(examples.sparkSession):
            # Materialize the input because MLlib evaluates it several times.
            weighted_df = materialize(
                training_df.union(smoothing_df)
                .select("point", weighted_labels)
                .filter("weight > 0")
            )
            estimator = LogisticRegression(
                weightCol="weight", regParam=penalty, tol=1e-5
            )
            model = estimator.fit(
                weighted_df.withColumn("features", array_to_vector(col("point")))
            )
        return cls(
            float(model.intercept),
            dict(zip(features, model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LogisticModel":
        params = files.read_json(spark, f"{model_dir}/weights.json")
        if params is None:
            raise FileNotFoundError(f"No model has been saved in {model_dir}.")
        return cls(**params)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        files.write_json(spark, f"{model_dir}/weights.json", asdict(self))

    def probability(self) -> Column:
        return sigmoid(
            sum(
                (col(name) * weight for name, weight in self.weights.items()),
                lit(self.intercept),
            )
        )
