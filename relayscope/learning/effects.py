"""Estimate the additive effects of servers and devices on the send rate.

The model is ``rate = mean + server effect + device effect``, fitted by ridge regression. Given the server effects,
each device effect has a closed form. Substituting it leaves a linear system in the server effects alone, which is
solved by preconditioned conjugate gradients. The solver is matrix-free, since building the matrix would generate
every pair of servers for each device, and all vectors are stored in DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from relayscope.functions.aggregates import sum_columns
from relayscope.functions.fields import clamp_rate, is_present
from relayscope.scratch import materialize_measuring
from relayscope.sources.tables import read_history

_MAX_STEPS = 500


def _build_server_equations(pair_stats: DataFrame, penalty: float) -> DataFrame:
    """Return each server's equation constants and initial solver state, with all effects set to 0."""
    records = col("records")
    devices = pair_stats.groupBy("peer_id").agg(
        (F.sum(records) + penalty).alias("inertia"), F.sum("excess").alias("own")
    )
    weight = records / col("inertia")
    return (
        pair_stats.join(devices, "peer_id", "left")
        .groupBy("relay_ip")
        .agg(
            (F.sum(records) + penalty).alias("inertia"),
            (F.sum(records * (1 - weight)) + penalty).alias("diagonal"),
            ((F.sum(weight) + 1) * penalty).alias("row_sum"),
            F.sum(col("excess") - weight * col("own")).alias("residual"),
        )
        .withColumns(
            {"effect": lit(0.0), "direction": col("residual") / col("diagonal")}
        )
    )


def _with_matrix_vector_product(
    servers: DataFrame, pair_stats: DataFrame, penalty: float
) -> DataFrame:
    """Set ``product`` to the system matrix multiplied by the ``direction`` vector."""
    records = col("records")
    devices = (
        pair_stats.join(servers.select("relay_ip", "direction"), "relay_ip", "left")
        .groupBy("peer_id")
        .agg(
            (F.sum(records * col("direction")) / (F.sum(records) + penalty)).alias(
                "shift"
            )
        )
    )
    pairs_with_shift = pair_stats.join(devices, "peer_id", "left")
    corrections = pairs_with_shift.groupBy("relay_ip").agg(
        F.sum(records * col("shift")).alias("absorbed")
    )
    product = col("inertia") * col("direction") - col("absorbed")
    return (
        corrections.join(servers, "relay_ip", "left")
        .withColumn("product", product)
        .drop("absorbed")
    )


def solve_server_effects(
    pair_stats: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each server's ``effect`` within ``tolerance``, from ``records`` and ``excess`` per device-server pair.

    The matrix has non-positive off-diagonal entries and positive row sums. The error in any effect is therefore
    bounded by the maximum of ``abs(residual) / row_sum``, which gives a safe stopping criterion.
    """
    direction, product, residual, diagonal = map(
        col, ("direction", "product", "residual", "diagonal")
    )
    error_bound = F.max(F.abs(residual) / col("row_sum"))
    servers, metrics = materialize_measuring(
        _build_server_equations(pair_stats, penalty), error=error_bound
    )
    for _ in range(_MAX_STEPS):
        if (metrics["error"] or 0) <= tolerance:
            return servers.select("relay_ip", "effect")
        if "curvature" in metrics:
            step_size = metrics["size"] / metrics["curvature"]
            next_sq_norm = (
                metrics["size"]
                - 2 * step_size * metrics["overlap"]
                + step_size**2 * metrics["product_size"]
            )
            updates = {
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * product,
            }
            next_direction = (
                residual / diagonal + next_sq_norm / metrics["size"] * direction
            )
            servers = servers.withColumns(updates).withColumn(
                "direction", next_direction
            )
        servers, metrics = materialize_measuring(
            _with_matrix_vector_product(servers, pair_stats, penalty),
            error=error_bound,
            size=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * product),
            overlap=F.sum(residual * product / diagonal),
            product_size=F.sum(product * product / diagonal),
        )
    raise RuntimeError(f"The server effects did not settle within {_MAX_STEPS} steps.")


def server_device_effects(
    spark: SparkSession, data_dir: str, penalty: float = 10.0, tolerance: float = 0.0015
) -> DataFrame:
    """Estimate the effect of each server and device on the send rate, controlling for each server's device mix.

    Returns one row per server and one per device. ``effect`` is relative to the overall mean rate, and ``penalty``
    shrinks it towards 0 where there are few records.
    """
    pair_stats, metrics = materialize_measuring(
        read_history(spark, data_dir)
        .filter(is_present("peer_id", "relay_ip") & col("rate").isNotNull())
        .groupBy("peer_id", "relay_ip")
        .agg(
            count("*").alias("records"),
            F.sum(clamp_rate(col("rate"))).alias("rate_sum"),
        ),
        mean=F.sum("rate_sum") / F.sum("records"),
    )
    pair_stats = pair_stats.withColumn(
        "excess", col("rate_sum") - col("records") * (metrics["mean"] or 0.0)
    )
    fitted = pair_stats.join(
        solve_server_effects(pair_stats, penalty, tolerance), "relay_ip", "left"
    )

    device_effect = F.sum(col("excess") - col("records") * col("effect")) / (
        F.sum("records") + penalty
    )
    servers, devices = (
        fitted.groupBy(
            lit(node_type).alias("node_type"), col(id_col).alias("node")
        ).agg(
            *sum_columns("records"),
            (F.sum("rate_sum") / F.sum("records")).alias("mean_rate"),
            effect.alias("effect"),
        )
        for node_type, id_col, effect in (
            ("server", "relay_ip", F.max("effect")),
            ("device", "peer_id", device_effect),
        )
    )
    return servers.unionByName(devices)
