"""Estimate the hourly fault probability of each room, server, ISP and device.

In the model, each entity is faulty in a given hour with a prior probability that depends on its kind. Records on a
path with at least one faulty entity are bad at a high rate, and all others at a low rate. Bad records therefore raise
an entity's fault probability only to the extent that nothing else explains them, while good records lower it.

On each side of the path (server or device), a group and its members form a tree, so inference is exact. The two
sides exchange messages by belief propagation. The two rates and four priors are estimated at the same time by
expectation maximisation. All evidence is represented as log-odds.
"""

import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    struct,
    zip_with,
)

from relayscope import files
from relayscope.functions.aggregates import sum_columns
from relayscope.learning.logistic import sigmoid
from relayscope.operators.blame import (
    DEVICE_STAGE,
    ENTITY_COLUMNS,
    SERVER_STAGE,
    BlameStage,
)
from relayscope.operators.hourly_blame import count_hourly_records
from relayscope.operators.lanes import join_salted_totals, compute_salted_totals
from relayscope.scratch import (
    ScratchPasses,
    materialize,
    materialize_measuring,
    scratch_scope,
)
from relayscope.sinks.tables import resolve_output_folder, replace_table
from relayscope.sources.tables import read_history

# Weight of a parameter's initial value, in pseudo-observations.
_PRIOR_STRENGTH = 50

# Fraction of its previous value that each message retains, so a fault cannot oscillate between the two sides.
_DAMPING = 0.2

TOLERANCE = 0.02
_MAX_SWEEPS = 300


@dataclass
class FaultModel:
    """Fault model parameters. The defaults are the initial values for training."""

    faulty_bad_share: float = 0.85
    healthy_bad_share: float = 0.03
    priors: dict[str, float] = field(
        default_factory=lambda: dict.fromkeys(ENTITY_COLUMNS, 0.02)
    )

    def prior_odds(self, kind: str) -> float:
        return math.log(self.priors[kind] / (1 - self.priors[kind]))

    def path_evidence(self) -> Column:
        """Return the log-likelihood ratio of a path's record counts with a fault versus without one."""
        bad_log_ratio = math.log(self.faulty_bad_share / self.healthy_bad_share)
        good_log_ratio = math.log(
            (1 - self.faulty_bad_share) / (1 - self.healthy_bad_share)
        )
        return (
            col("bad_records") * bad_log_ratio
            + (col("records") - col("bad_records")) * good_log_ratio
        )


def _update_probability(
    prior: float, successes: float | None, trials: float | None
) -> float:
    estimate = ((successes or 0) + _PRIOR_STRENGTH * prior) / (
        (trials or 0) + _PRIOR_STRENGTH
    )
    return min(max(estimate, 1e-6), 1 - 1e-6)


def _softplus(log_odds: Column) -> Column:
    """Compute ``log(1 + exp(x))`` without overflow."""
    return greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))


def _log_odds_or(left: Column, right: Column) -> Column:
    """Return the log-odds that at least one of two independent events occurs."""
    return left + _softplus(right + _softplus(-left))


def _compute_stage_beliefs(
    paths: DataFrame, stage: BlameStage, model: FaultModel
) -> DataFrame:
    """Compute ``group_odds``, and ``member_odds`` conditional on a healthy group, per hour, group and member.

    Also updates the model's priors for the stage's two entity kinds in place.
    """
    group_keys = ["hour_start", stage.group]
    prior = lit(model.prior_odds(stage.member_kind))
    # Apply the null filter that the join below would add anyway, so both join inputs share one scan of the paths.
    members = (
        paths.filter(col("hour_start").isNotNull() & col(stage.group).isNotNull())
        .groupBy(*group_keys, stage.member)
        .agg(*sum_columns("records", "bad_records", "evidence"))
        .withColumn("member_odds", prior + col("evidence"))
    )
    group_evidence = col("evidence") + _softplus(prior) - _softplus(col("member_odds"))
    groups = compute_salted_totals(
        members,
        group_keys,
        stage.member,
        group_odds=F.sum(group_evidence) + model.prior_odds(stage.group_kind),
        members=count("*"),
        group_counts=struct(*sum_columns("records", "bad_records")),
    )
    group_prob = sigmoid(col("group_odds"))
    beliefs, metrics = materialize_measuring(
        join_salted_totals(members, groups, group_keys, stage.member, "left"),
        groups=F.sum(1 / col("members")),
        faulty_groups=F.sum(group_prob / col("members")),
        members=F.sum(1 - group_prob),
        faulty_members=F.sum((1 - group_prob) * sigmoid(col("member_odds"))),
    )
    for kind, name in ((stage.group_kind, "groups"), (stage.member_kind, "members")):
        model.priors[kind] = _update_probability(
            FaultModel().priors[kind], metrics[f"faulty_{name}"], metrics[name]
        )
    return beliefs


def _pass_messages(
    paths: DataFrame, beliefs: DataFrame, stage: BlameStage, model: FaultModel
) -> tuple[DataFrame, float]:
    """Set ``other_side`` to the log-odds of a fault on this side of each path, given all other paths.

    Also updates the model's two bad-record rates in place. Returns the updated paths and the largest change in any
    probability on this side.
    """
    join_keys = ["hour_start", stage.group, stage.member]
    stage_probs_col = f"{stage.name}_chances"
    this_side = _log_odds_or(col("group_odds"), col("member_odds")).alias("this_side")
    message = col("this_side") - col("evidence")
    deltas = zip_with(
        "chances", stage_probs_col, lambda current, previous: F.abs(current - previous)
    )
    updates = {
        "side_before": col("other_side"),
        "other_side": (1 - _DAMPING) * message
        + _DAMPING * coalesce("side_before", message),
        "moved": array_max(deltas),
        stage_probs_col: col("chances"),
    }
    fault_prob = sigmoid(
        _log_odds_or(col("other_side"), col("side_before")) + model.path_evidence()
    )
    paths, metrics = materialize_measuring(
        paths.join(
            beliefs.select(
                *join_keys,
                this_side,
                array(*_fault_probabilities(stage, model)).alias("chances"),
            ),
            join_keys,
            "left",
        )
        .withColumns(updates)
        .drop("this_side", "evidence", "chances"),
        moved=F.max("moved"),
        faulty=F.sum(fault_prob * col("records")),
        faulty_bad=F.sum(fault_prob * col("bad_records")),
        healthy=F.sum((1 - fault_prob) * col("records")),
        healthy_bad=F.sum((1 - fault_prob) * col("bad_records")),
    )
    model.faulty_bad_share = _update_probability(
        FaultModel.faulty_bad_share, metrics["faulty_bad"], metrics["faulty"]
    )
    model.healthy_bad_share = _update_probability(
        FaultModel.healthy_bad_share, metrics["healthy_bad"], metrics["healthy"]
    )
    return paths, metrics["moved"] or 0.0


def _fault_probabilities(stage: BlameStage, model: FaultModel) -> tuple[Column, Column]:
    """Return the group and member fault probabilities as expressions over a beliefs DataFrame."""
    group_prob = sigmoid(col("group_odds"))
    return group_prob, group_prob * model.priors[stage.member_kind] + (
        1 - group_prob
    ) * sigmoid(col("member_odds"))


def _entity_probabilities(
    beliefs: DataFrame, stage: BlameStage, model: FaultModel
) -> DataFrame:
    """Return one row per entity and hour. A member of several groups gets the record-weighted mean probability."""
    group_prob, member_prob = _fault_probabilities(stage, model)
    groups = beliefs.select(
        "hour_start", lit(stage.group_kind), stage.group, "group_counts.*", group_prob
    )
    member_keys = lit(stage.member_kind).alias("kind"), col(stage.member).alias(
        "entity"
    )
    members = beliefs.groupBy("hour_start", *member_keys).agg(
        *sum_columns("records", "bad_records"),
        least(F.sum(member_prob * col("records")) / F.sum("records"), lit(1.0)).alias(
            "probability"
        ),
    )
    return members.union(groups.distinct())


def _has_converged(delta: float, previous_delta: float, tolerance: float) -> bool:
    """Check whether this delta plus all future deltas is within ``tolerance``, assuming geometric decay."""
    return delta * previous_delta <= tolerance * (previous_delta - delta)


def infer_faults(
    counts: DataFrame, tolerance: float = TOLERANCE
) -> tuple[DataFrame, FaultModel]:
    """Return each entity's fault ``probability`` and the fitted model, given record counts per hour and path.

    Iterates until the estimated total remaining change in every probability is at most ``tolerance``.
    """
    model = FaultModel()
    stages = (SERVER_STAGE, DEVICE_STAGE)
    other_side = col("other_side")
    device_prior = _log_odds_or(
        *(
            lit(model.prior_odds(kind))
            for kind in (DEVICE_STAGE.group_kind, DEVICE_STAGE.member_kind)
        )
    )
    initial_messages = {
        "other_side": device_prior,
        "side_before": lit(None).cast("double"),
    }
    paths = materialize(counts).withColumns(
        initial_messages
        | {f"{stage.name}_chances": lit([0.0, 0.0]) for stage in stages}
    )
    beliefs = {}
    deltas = []
    scratch = ScratchPasses(counts.sparkSession)
    while len(deltas) < 3 or not _has_converged(deltas[-1], deltas[-2], tolerance):
        if len(deltas) == _MAX_SWEEPS:
            raise RuntimeError(
                f"The fault probabilities still move by {deltas[-1]:.3g} after {_MAX_SWEEPS} sweeps."
            )
        deltas.append(0.0)
        with scratch.next_pass():
            for stage in stages:
                log_ratio = model.path_evidence()
                paths = paths.withColumn(
                    "evidence",
                    log_ratio
                    + _softplus(other_side)
                    - _softplus(other_side + log_ratio),
                )
                beliefs[stage] = _compute_stage_beliefs(paths, stage, model)
                paths, stage_delta = _pass_messages(paths, beliefs[stage], stage, model)
                deltas[-1] = max(deltas[-1], stage_delta)
    server_probs, device_probs = (
        _entity_probabilities(beliefs[stage], stage, model) for stage in stages
    )
    return server_probs.unionByName(device_probs), model


def probabilistic_root_cause(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Jointly infer the hourly fault probability of each room, server, ISP and device.

    Overwrites the ``fault_probabilities`` table and saves the fitted parameters to ``fault_model.json``. The job
    fails if the probabilities do not converge to within ``tolerance``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    with scratch_scope(spark):
        probabilities, model = infer_faults(
            count_hourly_records(read_history(spark, data_dir)), tolerance
        )
        files.write_json(spark, f"{output_path}/fault_model.json", asdict(model))
        return replace_table(probabilities, f"{output_path}/fault_probabilities")
