"""Connected components for graphs of any size, using only DataFrame operations.

Each iteration contracts every node into its minimum neighbour and drops the resulting self-loops.
Periodically switching to a new pseudo-random node ordering shrinks any graph by a constant factor,
so the number of iterations is logarithmic even for long chains (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import checkpoint_frame
from lapsewatch.sources.storage import scratch_folder, write_table

# Two iterations with the same ordering collapse a star graph, regardless of its centre's rank.
_STEPS_PER_ORDER = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` and its ``component``, identified by one of its member nodes.

    ``edges`` must have two columns of the same orderable type. Edge direction, duplicate edges,
    self-loops and edges with a null endpoint are ignored. To handle skew, the edges of high-degree
    nodes are aggregated map-side, or joined in a way that adaptive query execution can split.
    """
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        remaining_edges = write_table(
            _normalize_edges(edges.toDF("a", "b")), f"{scratch_dir}/edges"
        )
        leader_history = []
        while not remaining_edges.isEmpty():
            iteration = len(leader_history)
            leaders = write_table(
                _find_min_neighbours(remaining_edges, iteration // _STEPS_PER_ORDER),
                f"{scratch_dir}/nodes-{iteration}",
            )
            remaining_edges = write_table(
                _contract_edges(remaining_edges, leaders),
                f"{scratch_dir}/edges-{iteration}",
            )
            leader_history.append(leaders)
        labels = leader_history.pop() if leader_history else remaining_edges
        for leaders in reversed(leader_history):
            joined_df = leaders.join(
                labels.toDF("leader", "component"), "leader", "left"
            )
            labels = joined_df.select("node", F.coalesce("component", "leader"))
        return checkpoint_frame(labels.toDF("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, order_seed: int) -> DataFrame:
    """Find each node's minimum neighbour, including itself, ranked by hash (by id for seed 0)."""
    incident_edges = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    if order_seed == 0:
        return incident_edges.groupBy("node").agg(F.min("a").alias("leader"))
    ranked_endpoints = [
        F.struct(
            F.xxhash64(endpoint, F.lit(order_seed)).alias("rank"),
            F.col(endpoint).alias("end"),
        )
        for endpoint in ("a", "b")
    ]
    return incident_edges.groupBy("node").agg(
        F.min(F.least(*ranked_endpoints))["end"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled_df = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(
        relabelled_df.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )
