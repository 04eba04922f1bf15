"""Iterative graph algorithms on edge tables with the columns ``source`` and ``target``.

Each iteration runs joins and aggregations and stages the result, which truncates lineage and limits recomputation
after executor loss to the current step. Earlier results are released, and no step collects a node's neighbours in one task.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    coalesce_if_small,
    within_broadcast_limits,
)
from tillbook.runtime.buckets import Buckets
from tillbook.runtime.session import shuffle_partitions
from tillbook.runtime.staging import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_measure,
    staging_folder,
)

LINKS_PER_LANE = 10_000
_MIN_LINKS_PER_TASK = 50_000
_HOPS_PER_MERGE = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is relabelled to the node with
    the lowest hash among itself and its neighbours, and the resulting self-loops are dropped. Each iteration
    removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
    """
    mappings, to_release = [], []
    for iteration in count():
        undirected = edges.filter("source <> target").selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges, edge_count = stage_and_count(undirected.distinct(), "edges")
        release_staged(*to_release)
        to_release = [edges]
        if not edge_count:
            break
        edges = coalesce_if_small(edges, edge_count)
        mapping = _contraction_mapping(edges, iteration)
        mappings.append(mapping)
        lookup = broadcast_if_small(mapping)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", lookup), "target", lookup
        )

    # Compose the mappings in reverse, so each join is only as large as that iteration's mapping.
    labels = lookup = edges.selectExpr("source AS node", "target AS name")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "name", lookup)
        lookup = F.broadcast(labels) if fits_broadcast(mapping) else labels
    return labels.withColumnRenamed("name", "component")


def _contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to ``name``, the node with the lowest hash among itself and its neighbours."""
    ends = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"if(xxhash64(source, {seed}) < xxhash64(target, {seed}), source, target) AS lower_end",
    )
    return stage(
        ends.groupBy("node").agg(
            F.expr(f"min_by(lower_end, xxhash64(lower_end, {seed})) AS name")
        ),
        "names",
    )


def _relabel_nodes(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Relabel the nodes in ``column`` using the ``names`` mapping, leaving unmapped nodes unchanged."""
    mapping = names.selectExpr("node AS _old", "name AS _new")
    joined = rows.join(mapping, F.expr(f"{column} = _old"), "left")
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")


def find_earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``seeds`` by a time-respecting path, with its earliest ``reached_at``.

    An edge is traversable if its ``moment`` is strictly after its source was reached. Each iteration expands
    and writes only the frontier (nodes whose arrival time just improved), until it is empty. Edges are
    bucketed by source once to avoid a shuffle per iteration, and each scan skips edges outside the frontier's
    node range or before its earliest arrival time.
    """
    spark = edges.sparkSession
    dtypes = dict(edges.dtypes)
    buckets = Buckets("source", shuffle_partitions(spark))
    folder = staging_folder(spark, "edges")
    out_edges = edges.select("source", "target", "moment").dropna()
    buckets.write(out_edges, folder)
    out_edges = buckets.read(spark, folder, out_edges.schema)

    frontiers, candidates = [], seeds
    while True:
        earliest = _min_arrival_per_node([candidates])
        if frontiers:
            visited = reduce(DataFrame.union, frontiers).toDF("known", "known_at")
            earliest = earliest.join(
                visited, F.expr("node = known AND known_at <= reached_at"), "left_anti"
            )
        frontier, metrics = stage_and_measure(
            earliest,
            "frontier",
            rows=F.count("*"),
            size=F.sum(F.octet_length("node")),
            first=F.min("node"),
            last=F.max("node"),
            since=F.min("reached_at").cast("string"),
        )
        if not metrics["rows"]:
            return _merge_frontiers([*frontiers, frontier])
        frontiers = [
            *(
                frontiers
                if len(frontiers) < _HOPS_PER_MERGE
                else [_merge_frontiers(frontiers)]
            ),
            frontier,
        ]

        in_range = F.col("source").between(metrics["first"], metrics["last"]) & (
            F.col("moment") > F.lit(metrics["since"]).cast(dtypes["moment"])
        )
        frontier = frontier.withColumnRenamed("node", "source")
        is_small = within_broadcast_limits(metrics["rows"], metrics["size"])
        hops = out_edges.filter(in_range).join(
            F.broadcast(frontier) if is_small else buckets.align(frontier), "source"
        )
        candidates = hops.filter("moment > reached_at").selectExpr(
            "target AS node", "moment AS reached_at"
        )


def _min_arrival_per_node(arrivals: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, arrivals)
        .groupBy("node")
        .agg(F.min("reached_at").alias("reached_at"))
    )


def _merge_frontiers(frontiers: list[DataFrame]) -> DataFrame:
    merged = stage(_min_arrival_per_node(frontiers), "reached")
    release_staged(*frontiers)
    return merged


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``rank``, ``weight_in`` and ``weight_out`` of each ``node``.

    A node distributes its rank in proportion to the positive ``weight`` of its outgoing edges; a dangling
    node distributes it uniformly across all nodes. The ranks sum to 1.
    """
    pairs, pair_count = stage_and_count(
        edges.groupBy("source", "target").agg(F.sum("weight").alias("weight")), "pairs"
    )
    endpoints = pairs.selectExpr(
        "stack(2, target, weight, NULL, source, NULL, weight) AS (node, received, sent)"
    )
    totals = endpoints.groupBy("node").agg(
        F.expr("nvl(sum(received), 0) AS weight_in"),
        F.expr("nvl(sum(sent), 0) AS weight_out"),
        F.expr(f"int(count(sent) DIV {LINKS_PER_LANE}) + 1 AS lanes"),
    )
    nodes, node_count = stage_and_count(totals, "nodes")

    # A node's rank is its inflow from incoming edges plus a uniform base rank that makes the ranks sum to 1.
    base_rank = 1 / max(node_count, 1)
    inflows = nodes.selectExpr("node", "lanes", "0D AS inflow").filter("false")
    with _partitioned_links(pairs, pair_count, nodes) as links:
        for _ in range(iterations if node_count else 0):
            salted = inflows.selectExpr(
                "node AS source", "explode(sequence(0, lanes - 1)) AS lane", "inflow"
            )
            inflow_expr = F.expr(
                f"{damping}D * sum(share * (nvl(inflow, 0) + {base_rank}D)) AS inflow"
            )
            by_target = links.join(
                salted.hint("shuffle_hash"), ["source", "lane"], "left"
            ).groupBy("node", "lanes")
            previous_inflows = inflows
            inflows, metrics = stage_and_measure(
                by_target.agg(inflow_expr), "inflows", total=F.sum("inflow")
            )
            release_staged(previous_inflows)
            base_rank = (1 - metrics["total"]) / node_count
    ranked = nodes.join(inflows.drop("lanes"), "node", "left")
    return ranked.selectExpr(
        "node", f"nvl(inflow, 0) + {base_rank}D AS rank", "weight_in", "weight_out"
    )


@contextmanager
def _partitioned_links(
    pairs: DataFrame, pair_count: int, nodes: DataFrame
) -> Iterator[DataFrame]:
    """Yield the links with their ``share`` of the source's weight, partitioned and cached for all iterations.

    To limit skew, a high-degree node's links are salted by ``lane``, and each salt gets a copy of its rank.
    """
    # Adaptive query execution does not coalesce cached partitions, so use fewer up front for a small graph.
    num_partitions = min(
        shuffle_partitions(pairs.sparkSession), 2 + pair_count // _MIN_LINKS_PER_TASK
    )
    nodes = broadcast_if_small(nodes)
    links = (
        pairs.join(
            nodes.selectExpr("node AS source", "weight_out", "lanes AS source_lanes"),
            "source",
        )
        .join(nodes.select("node", "lanes"), F.expr("target = node"))
        .selectExpr(
            "source",
            "int(pmod(xxhash64(target), source_lanes)) AS lane",
            "node",
            "lanes",
            "double(weight) / double(weight_out) AS share",
        )
        .repartition(num_partitions, "source", "lane")
        .persist()
    )
    try:
        yield links
    finally:
        links.unpersist()
