"""Select the highest-scoring root-to-leaf paths in conversation reply trees.

Both passes use pointer jumping: each self-join doubles the distance covered, so a thread of depth d
takes about log2(d) joins. Shallow threads finish early, and neither full ancestor lists nor message
text are shuffled in these joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
    when,
)

from clicktide.functions.measures import zero_if_null
from clicktide.operators.frames import union_all
from clicktide.operators.skew import Lookup
from clicktide.workspace import materialize


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Each row becomes a message whose parent is the previous one. Ties on turn are broken by role and
    text, and null turns sort last.
    """
    sort_keys = (asc_nulls_last(name) for name in ("turn", "role", "text"))
    message_id = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    return turns.select(
        "conv_id", message_id.alias("message_id"), "role", "text"
    ).withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` root-to-leaf paths.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by descending mean score, then descending length,
    then leaf id. Returns ``conv_id``, ``branch`` (the one-based rank), ``path_score``,
    ``position`` (zero-based), ``message_id``, ``role`` and ``text``.

    A message whose parent is null or missing is a root. A null or NaN score counts as 0, and null
    is a valid id. Rows with the same ids are deduplicated, keeping the highest score. Messages in a
    cycle, and their descendants, have no root and are excluded.
    """
    parent_id = col("parent_id").cast(messages.schema["message_id"].dataType)
    nodes = messages.select(
        _node_key(col("message_id")).alias("node"),
        zero_if_null(nanvl(col("score").cast("double"), lit(0.0))).alias("score"),
        when(parent_id.isNotNull(), _node_key(parent_id)).alias("above"),
        "role",
        "text",
    )
    levels = _build_ancestor_levels(_deduplicate_nodes(nodes, "score", "above"))
    return (
        _add_ancestors(_select_best_leaves(levels, branches), levels[:-1])
        .join(_deduplicate_nodes(nodes, "score", "above", "role", "text"), "node")
        .select(
            "node.conv_id",
            "branch",
            "path_score",
            "position",
            "node.message_id",
            "role",
            "text",
        )
    )


def _node_key(message_id: Column) -> Column:
    """Build a null-safe join key: null ids compare equal when wrapped in a struct."""
    return struct("conv_id", message_id.alias("message_id"))


def _deduplicate_nodes(nodes: DataFrame, *columns: str) -> DataFrame:
    best = F.max(struct(*columns)).alias("best")
    return nodes.groupBy("node").agg(best).select("node", "best.*")


def _build_ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Build jump tables where level k sums ``score`` and ``length`` over up to 2**k messages.

    Each sum starts at a node and runs towards the root. ``above`` points to the next ancestor, and
    is null once the root is included. In later levels the node is no longer ``fresh``, and is
    retained only while an active node references it.
    """
    levels = [materialize(edges.selectExpr("*", "1 as length", "true as fresh"))]
    active_count = None
    while True:
        level = levels[-1]
        active = level.filter(col("above").isNotNull())
        previous_count = active_count
        active_count = active.count()
        # If no message reached its root in this iteration, only cycles remain.
        if active_count in (0, previous_count):
            return levels
        referenced = level.join(_referenced_ancestors(active), "node", "left_semi")
        ancestors = referenced.select(
            col("node").alias("above"), struct("*").alias("next")
        )
        advanced = (
            Lookup.shuffled(active, ["above"])
            .join(active, ancestors)
            .select(
                "node",
                (col("score") + zero_if_null(col("next.score"))).alias("score"),
                "next.above",
                (col("length") + zero_if_null(col("next.length"))).alias("length"),
                "fresh",
            )
        )
        resolved = referenced.filter(col("above").isNull()).withColumn(
            "fresh", lit(False)
        )
        levels.append(materialize(resolved.unionByName(advanced)))


def _referenced_ancestors(level: DataFrame) -> DataFrame:
    return level.select(col("above").alias("node")).distinct()


def _select_best_leaves(levels: list[DataFrame], branches: int) -> DataFrame:
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("path_score"), desc("position"), "node"
    )
    return (
        union_all(levels)
        .filter("fresh and above is null")
        .join(_referenced_ancestors(levels[0]), "node", "left_anti")
        .selectExpr("node", "score / length as path_score", "length - 1 as position")
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= branches)
    )


def _add_ancestors(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add all ancestors of the leaves, halving the jump distance with every join."""
    path_nodes = leaves
    for power, level in reversed(list(enumerate(levels))):
        stack_expr = f"stack(2, node, position, above, position - {2**power}) as (node, position)"
        joined = path_nodes.join(level.select("node", "above").dropna(), "node", "left")
        path_nodes = joined.selectExpr("branch", "path_score", stack_expr).filter(
            "position >= 0"
        )
    return path_nodes
