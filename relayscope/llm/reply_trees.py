"""Select the best root-to-leaf paths in reply trees using only built-in functions.

Trees are traversed by pointer doubling, so a thread of depth d takes log2(d) self-joins. The upward pass accumulates
each message's path length and score from the root, which enumerates and scores all paths with one row per leaf. Only
the selected paths are then expanded into messages, reusing the same ancestor tables. No tree is collected in a single
task, and replies to the same message are distributed across all tasks to avoid skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    lit,
    nanvl,
    nullifzero,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from relayscope.operators.lanes import salted_lookup_join
from relayscope.scratch import materialize, materialize_measuring

_PATH_TOTAL_COLUMNS = ("length", "scored", "total")


def turns_to_reply_trees(conversations: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role``, ``text`` rows to trees where each turn replies to the previous one.

    Duplicate rows are kept as separate turns. Null turn numbers sort last, and ties are broken by role, then text.
    """
    window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ("turn", "role", "text"))
    )
    numbered = conversations.select(
        "conv_id", row_number().over(window).alias("message_id"), "role", "text"
    )
    parent_id = nullifzero(col("message_id") - 1)
    return numbered.withColumns(
        {"parent_id": parent_id, "score": lit(None).cast("double")}
    )


def _node_key(id_col: str) -> Column:
    """Build the join key as a struct so that joins are null-safe on ``conv_id``."""
    return when(
        col(id_col).isNotNull(), struct("conv_id", col(id_col).alias("message_id"))
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Return one row per message, with path totals from the message up to, but excluding, its ``ancestor``."""
    content = struct(_node_key("parent_id").alias("ancestor"), "role", "text", "score")
    grouped = messages.filter(col("message_id").isNotNull()).groupBy(
        "conv_id", "message_id"
    )
    nodes = grouped.agg(F.max(content).alias("content")).select(
        _node_key("message_id").alias("node"), "content.*"
    )
    score = nanvl(col("score").cast("double"), lit(None))
    totals = {
        "length": lit(1).cast("long"),
        "scored": score.isNotNull().cast("long"),
        "total": zeroifnull(score),
    }
    return nodes.withColumns(totals).drop("score")


def _filter_unresolved_nodes(table: DataFrame) -> DataFrame:
    return table.filter(col("ancestor").isNotNull()).select(
        "node", "ancestor", *_PATH_TOTAL_COLUMNS
    )


def _union_resolved_nodes(tables: list[DataFrame]) -> DataFrame:
    """Union the nodes whose path is resolved up to the root. Each is resolved in exactly one table."""
    segments = reduce(
        DataFrame.unionByName,
        (table.select("node", "ancestor", *_PATH_TOTAL_COLUMNS) for table in tables),
    )
    return segments.filter(col("ancestor").isNull())


def _double_ancestor_pointers(tables: list[DataFrame]) -> DataFrame:
    unresolved = _filter_unresolved_nodes(tables[-1])
    all_nodes = unresolved.unionByName(_union_resolved_nodes(tables))
    lookup = all_nodes.select(
        col("node").alias("ancestor"),
        struct("ancestor", *_PATH_TOTAL_COLUMNS).alias("upper"),
    )
    totals = (
        (col(name) + zeroifnull(f"upper.{name}")).alias(name)
        for name in _PATH_TOTAL_COLUMNS
    )
    return salted_lookup_join(unresolved, lookup, ["ancestor"], "node", "left").select(
        "node", "upper.ancestor", *totals
    )


def _build_ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """Build the binary lifting tables. Table k holds the 2^k-th ancestors and omits nodes resolved earlier.

    In a forest, every iteration resolves at least one node, so an iteration without progress means only cycles remain.
    """
    tables = []
    n_unresolved = None
    nodes = _build_nodes(messages)
    while True:
        table, metrics = materialize_measuring(nodes, climbing=count("ancestor"))
        tables.append(table)
        if metrics["climbing"] in (0, n_unresolved):
            return tables
        n_unresolved = metrics["climbing"]
        nodes = _double_ancestor_pointers(tables)


def _expand_ancestors(leaves: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Expand leaves into full paths, largest jumps first. Each leaf is added at the first jump within its depth."""
    position = col("position")
    expanded = leaves.limit(0)
    for level, table in reversed(list(enumerate(tables[:-1]))):
        expanded = expanded.unionByName(
            leaves.filter(position.between(1 << level, (2 << level) - 1))
        )
        ancestor = struct(
            col("ancestor").alias("node"), (position - (1 << level)).alias("position")
        )
        node_and_ancestor = inline(array(struct("node", "position"), ancestor))
        expanded = (
            expanded.join(_filter_unresolved_nodes(table), "node", "left")
            .select("branch", "branch_score", node_and_ancestor)
            .filter(position >= 0)
        )
    return expanded.unionByName(leaves.filter(position == 0))


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on the top ``branches`` paths of each tree, or on all paths if ``branches`` is None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. The result has ``conv_id``, ``branch`` (1 for the best), ``branch_score``, ``position`` (0 at the root),
    ``message_id``, ``role`` and ``text``.

    A path's score is the mean of its message scores, ignoring nulls and NaNs. Unscored paths rank last, and ties are
    broken by longest path, then smallest leaf id. A message with a null or missing parent is a root. Messages with a
    null id are dropped, as are cycles and their descendants. Rows with the same ids are deduplicated by keeping the
    maximum by parent, role, text and score. A null ``conv_id`` is treated like any other value, and empty input
    yields empty output.
    """
    tables = _build_ancestor_tables(messages)
    nodes = tables[0]
    resolved = _union_resolved_nodes(tables)
    leaves = resolved.join(
        nodes.select(col("ancestor").alias("node")).distinct(), "node", "left_anti"
    )
    paths = leaves.withColumn("branch_score", try_divide("total", "scored"))
    window = Window.partitionBy("node.conv_id").orderBy(
        desc("branch_score"), desc("length"), "node.message_id"
    )
    position = (col("length") - 1).alias("position")
    ranked = paths.select(
        row_number().over(window).alias("branch"), "branch_score", "node", position
    )
    selected = materialize(
        ranked if branches is None else ranked.filter(col("branch") <= branches)
    )
    turns = _expand_ancestors(selected, tables).join(nodes, "node")
    return turns.select(
        "node.conv_id",
        "branch",
        "branch_score",
        "position",
        "node.message_id",
        "role",
        "text",
    )
