"""Rank resources by running PageRank on the navigation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.ordered import with_window_columns
from clickloom.operators.sessions import SESSION_KEYS, SESSION_ORDER, get_session_steps
from clickloom.operators.shape import filter_not_null
from clickloom.operators.skew import find_skewed_keys, skew_join
from clickloom.session import get_task_count
from clickloom.sources.workspace import interim_tables, materialize

# Virtual node that holds the uniform component of the score, shared by every real node.
_TELEPORT_NODE = -1
_ITERATIONS_PER_CHECKPOINT = 5


def rank_resources(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of every URL, using in-session transitions between different URLs as edges."""
    steps = with_window_columns(
        filter_not_null(get_session_steps(events, "url"), "url"),
        SESSION_KEYS,
        SESSION_ORDER,
        previous={"came_from": "url"},
    )
    previous_url = F.nullif(F.col("came_from"), F.col("url")).alias("came_from")
    visit_counts = materialize(
        steps.groupBy(previous_url, "url").agg(F.count("*").alias("weight")), "arrivals"
    )
    in_weight = F.sum(
        F.when(F.isnull("came_from"), 0).otherwise(F.col("weight"))
    ).alias("in_weight")
    indexed_urls = (
        visit_counts.groupBy("url")
        .agg(in_weight)
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = materialize(indexed_urls, "nodes")
    sources = nodes.selectExpr("url as came_from", "node as source")
    targets = nodes.selectExpr("url", "node as target")
    url_edges = filter_not_null(visit_counts, "came_from")
    with_source = skew_join(url_edges, sources, ["came_from"], spread_by=["url"])
    edges = skew_join(
        with_source, targets, ["url"], ["source"], sized_by=url_edges
    ).select("source", "target", "weight")
    return page_rank(nodes, edges, iterations, damping).select(
        "url", "in_weight", "score"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank ``score`` to each ``node``, given edges with ``source``, ``target`` and ``weight`` columns.

    Node IDs must be non-negative. Uniformly distributed rank is held in a virtual teleport node, so each
    iteration is a single join and aggregation, with no global total to collect between iterations.
    """
    num_nodes = nodes.count()
    if not num_nodes or not iterations:
        return nodes.withColumn("score", F.lit(1 / max(num_nodes, 1)))
    with interim_tables(nodes.sparkSession, "page-rank") as checkpoint:
        transitions = checkpoint(
            _build_transition_weights(nodes, num_nodes, checkpoint(edges), damping)
        )
        skewed = find_skewed_keys(transitions, ["source"])
        # Initial ranks are uniform, so only the teleport node contributes in the first iteration.
        ranks = transitions.filter(F.col("source") == _TELEPORT_NODE).selectExpr(
            "target as source", f"share / {num_nodes} as held"
        )
        # Partition and cache the transitions once, so that each iteration shuffles only the ranks.
        join_keys = skewed.salted_keys
        partitioned = skewed.spread(transitions, ["target"]).repartition(
            get_task_count(nodes.sparkSession), *join_keys
        )
        cached_transitions = partitioned.sortWithinPartitions(*join_keys).persist()
        try:
            for iteration in range(1, iterations):
                if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                    ranks = checkpoint(ranks)
                contributions = cached_transitions.join(skewed.copy(ranks), join_keys)
                ranks = (
                    contributions.groupBy("target")
                    .agg(F.sum(F.col("held") * F.col("share")))
                    .toDF("source", "held")
                )
            ranks = materialize(ranks, "scores")
        finally:
            cached_transitions.unpersist()
    teleport_rank = ranks.filter(F.col("source") == _TELEPORT_NODE).first().held
    scored = nodes.join(ranks.toDF("node", "held"), "node", "left")
    return scored.withColumn(
        "score", F.coalesce("held", F.lit(0.0)) + teleport_rank
    ).drop("held")


def _build_transition_weights(
    nodes: DataFrame, num_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of each ``source`` node's rank that passes to each ``target`` in one iteration."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    edge_shares = skew_join(
        edges, out_weights, ["source"], spread_by=["target"]
    ).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    teleport_share = (
        F.when(F.isnull("out_weight"), 1.0).otherwise(1 - damping) / num_nodes
    )
    teleport_edges = (
        nodes.selectExpr("node as source")
        .join(out_weights, "source", "left")
        .select(
            "source",
            F.lit(_TELEPORT_NODE).cast("long").alias("target"),
            teleport_share.alias("share"),
        )
    )
    # The teleport node's rank applies to every node, so its outgoing weights are the sum of all of theirs.
    all_edges = edge_shares.unionByName(teleport_edges).withColumn(
        "source", F.explode(F.array("source", F.lit(_TELEPORT_NODE)))
    )
    return all_edges.groupBy("source", "target").agg(F.sum("share").alias("share"))
