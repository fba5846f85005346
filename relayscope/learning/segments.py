"""Segment devices by behaviour using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from relayscope import files
from relayscope.functions.fields import is_present, parse_field
from relayscope.scratch import materialize_measuring
from relayscope.sinks.tables import resolve_output_folder
from relayscope.sources.tables import read_history

FEATURES = ("mean_rate", "bad_share", "mean_bitrate", "mean_framerate")

# A standard deviation below this fraction of the feature's mean is treated as floating-point summation noise.
_MIN_STDDEV = 1e-12


def device_features(history: DataFrame) -> DataFrame:
    """Compute per-device means over the records whose send rate, bitrate and frame rate can all be parsed."""
    return (
        history.filter(is_present("peer_id"))
        .select(
            "peer_id",
            "rate",
            "bad",
            *(
                parse_field(name, "int").alias(name)
                for name in ("bitrate", "framerate")
            ),
        )
        .dropna()
        .groupBy("peer_id")
        .agg(
            count("*").alias("records"),
            avg("rate").alias("mean_rate"),
            avg(col("bad").cast("int")).alias("bad_share"),
            avg("bitrate").alias("mean_bitrate"),
            avg("framerate").alias("mean_framerate"),
        )
    )


def _standardise_features(scaling: dict) -> list[Column]:
    return [
        (col(name) - scaling[name]["mean"]) * scaling[name]["factor"]
        for name in FEATURES
    ]


def _fit_centroids(
    devices: DataFrame, scaling: dict, segments: int, attempts: int
) -> list[list[float]]:
    """Return the centroids of the best k-means run: most non-empty clusters, then lowest training cost."""
    features = array(*_standardise_features(scaling))
    # MLlib fails if there are fewer distinct points than requested centroids.
    distinct_points = devices.select(features).distinct().take(segments + 1)
    if len(distinct_points) <= segments:
        return sorted(row[0] for row in distinct_points)
    points = devices.select(array_to_vector(features).alias("features"))
    kmeans = KMeans(k=segments, initSteps=segments, maxIter=200, tol=1e-3)
    models = (kmeans.setSeed(seed).fit(points) for seed in range(attempts))
    best_model = max(
        models,
        key=lambda model: (
            sum(map(bool, model.summary.clusterSizes)),
            -model.summary.trainingCost,
        ),
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_segments(devices: DataFrame, model_path: str) -> DataFrame:
    """Assign each device the ``segment`` of its nearest saved centroid, numbered by ascending send rate."""
    model = files.read_json(devices.sparkSession, model_path)
    if not model["centres"]:
        return devices.withColumn("segment", lit(None).cast("int"))
    features = _standardise_features(model["scaling"])
    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in model["centres"]
        )
    )
    return devices.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def segment_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 4,
    attempts: int = 2,
) -> DataFrame:
    """Cluster devices by send rate, bitrate and frame rate to separate persistently degraded from healthy devices.

    The scaling parameters and centroids are saved to ``device_segments.json``.
    """
    devices, metrics = materialize_measuring(
        device_features(read_history(spark, data_dir)),
        devices=count("*"),
        **{f"{name}_mean": avg(name) for name in FEATURES},
        **{f"{name}_spread": stddev_pop(name) for name in FEATURES},
    )
    scaling, centroids = {}, []
    if metrics["devices"]:
        for name in FEATURES:
            mean = metrics[f"{name}_mean"]
            stddev = metrics[f"{name}_spread"]
            scaling[name] = {
                "mean": mean,
                "factor": 1 / stddev if stddev > _MIN_STDDEV * abs(mean) else 0.0,
            }
        centroids = _fit_centroids(devices, scaling, segments, attempts)
    model_path = f"{resolve_output_folder(spark, output_dir)}/device_segments.json"
    files.write_json(spark, model_path, {"scaling": scaling, "centres": centroids})
    return assign_segments(devices, model_path)
