"""Join-based graph algorithms. Iterations are checkpointed to shared storage, so executor loss reruns only one."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.totals import total
from reelmill.operators.joins import lookup_join, salt_count_sql, union_all
from reelmill.operators.ranking import first_k_per_group
from reelmill.storage.scratch import IterationCheckpointer, materialize_with_metrics

# Partitions with fewer nodes than this don't justify the overhead of a task in every iteration.
MIN_NODES_PER_TASK = 2_000
# Prune finished nodes from the working set once there are more than this many per pending link.
FINISHED_PER_UNDERWAY = 8
ITERATIONS_PER_LEAP = 6
LEAP_WAYS = 8


def find_nearest_roots(links: DataFrame) -> DataFrame:
    """Return the nearest `root` for each `node` and its distance in `steps`, omitting nodes that reach no root.

    `links` has one row per edge from `node` to `target`, and `arrived` indicates whether the target is a root.
    Path compression skips targets with a single outgoing link, so a chain of n links takes about log2(n)
    iterations. Targets with several outgoing links propagate their best known distance backwards until
    convergence. That is slow on heavily branching chains, so pointer jumping runs periodically on the best paths.
    """
    links = links.select(
        "node", "target", "arrived", F.lit(1).cast("bigint").alias("steps")
    )
    checkpointer = IterationCheckpointer("links")
    previous_totals = None
    finished_dfs = []
    resolved_aggs = {
        "nodes": F.count_if("arrived"),
        "steps": total(F.when(F.col("arrived"), F.col("steps"))),
    }
    for iteration in count(1):
        links, metrics = checkpointer.advance(
            _shorten(links), underway=F.count_if(~F.col("arrived")), **resolved_aggs
        )
        if not metrics["underway"] or previous_totals == [
            metrics[name] for name in resolved_aggs
        ]:
            return union_all([*finished_dfs, links.where("arrived")]).selectExpr(
                "node", "target AS root", "steps"
            )
        previous_totals = [metrics[name] for name in resolved_aggs]
        if metrics["nodes"] > FINISHED_PER_UNDERWAY * metrics["underway"]:
            active_nodes = (
                links.where("NOT arrived")
                .select(F.explode(F.array("node", "target")).alias("node"))
                .distinct()
            )
            finished, finished_metrics = materialize_with_metrics(
                lookup_join(links, active_nodes, ["node"], "left_anti"),
                "arrivals",
                **resolved_aggs,
            )
            finished_dfs.append(finished)
            links = lookup_join(links, active_nodes, ["node"], "left_semi")
            previous_totals = [metrics[n] - finished_metrics[n] for n in resolved_aggs]
        if (
            iteration % ITERATIONS_PER_LEAP == 0
            and not links.groupBy("node").count().where("count > 1").isEmpty()
        ):
            links = links.unionByName(
                _pointer_jump(links, doublings=metrics["underway"].bit_length())
            )


def _pointer_jump(links: DataFrame, doublings: int) -> DataFrame:
    """Find paths to roots by pointer jumping along each node's `LEAP_WAYS` shortest estimated paths.

    The paths are valid but not necessarily the shortest. Later iterations refine them.
    """
    distances = links.where("arrived").selectExpr("node AS target", "steps AS beyond")
    distance_order = F.asc_nulls_last(F.expr("steps + if(arrived, 0, beyond)"))

    def select_best_paths(paths: DataFrame) -> DataFrame:
        with_distances = lookup_join(paths, distances, ["target"], "left")
        best_paths = first_k_per_group(
            with_distances, ["node", "arrived"], [distance_order, "target"], LEAP_WAYS
        )
        return best_paths.where("NOT arrived OR place = 1").select(*links.columns)

    paths, checkpointer = select_best_paths(links), IterationCheckpointer("leap")
    for _ in range(doublings):
        doubled = lookup_join(
            paths.where("NOT arrived").selectExpr(
                "node AS start", "target AS node", "steps AS before"
            ),
            paths,
            ["node"],
        ).selectExpr(
            "start AS node", "target", "arrived", "try_add(before, steps) AS steps"
        )
        candidates = doubled.where("steps IS NOT NULL").unionByName(
            paths.where("arrived")
        )
        shortest = candidates.groupBy("node", "target", "arrived").agg(
            F.min("steps").alias("steps")
        )
        paths, metrics = checkpointer.advance(
            select_best_paths(shortest), underway=F.count_if(~F.col("arrived"))
        )
        if not metrics["underway"]:
            break
    return paths.where("arrived")


def _shorten(links: DataFrame) -> DataFrame:
    """Compress paths by extending each pending link with its target's best link, dropping links to dead ends."""
    best_link = F.min(F.struct(~F.col("arrived"), "steps", "target", "arrived"))
    next_hops = links.groupBy(F.col("node")).agg(
        F.count("*").alias("ways"), best_link.alias("best")
    )
    extended_link = F.struct(
        "best.target", "best.arrived", F.try_add("steps", "best.steps").alias("steps")
    )
    successors = F.array(
        F.when(F.expr("ways = 1 OR best.arrived"), extended_link),
        F.when(F.expr("ways > 1"), F.struct("target", "arrived", "steps")),
    )
    compressed = (
        lookup_join(
            links.where("NOT arrived"),
            next_hops.withColumnRenamed("node", "target"),
            ["target"],
        )
        .select("node", F.inline(successors))
        .where("steps IS NOT NULL AND (arrived OR node != target)")
    )
    return (
        compressed.unionByName(links.where("arrived"))
        .groupBy("node", "arrived", F.when(~F.col("arrived"), F.col("target")))
        .agg(F.min(F.struct("steps", "target")).alias("shortest"))
        .select("node", "shortest.target", "arrived", "shortest.steps")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (a, b) to `root`, the smallest node in its connected component.

    Roots themselves are omitted. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge count never increases, and the number
    of iterations grows with the logarithm of the component size.
    """
    links = edges.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    checkpointer = IterationCheckpointer("components")
    while True:
        links, _ = checkpointer.advance(links.distinct())
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.where("points = 1 AND links > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its root's smallest neighbour, if that is smaller than the root."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    joined = lookup_join(links, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to its smallest root."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup_join(links, min_roots, ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def partition_edges_with_salt(edges: DataFrame, tasks: int) -> tuple[DataFrame, Column]:
    """Return the edges partitioned by node and salt, and an array expression listing each node's salts.

    The edges have columns (`node`, `target`, `degree`, `salt`). Most nodes have one salt. High-degree nodes
    have many, which distributes their edges across all tasks.
    """
    edges = edges.withColumnRenamed("source", "node")
    num_salts = F.expr(salt_count_sql(edges, ["node"]))
    salt_values = F.sequence(F.lit(0), num_salts - 1)
    degrees = (
        edges.groupBy("node")
        .agg(F.count("*").alias("degree"))
        .withColumn("salt", F.explode(salt_values))
    )
    outgoing = edges.withColumn("salt", F.pmod(F.hash("target"), num_salts)).join(
        degrees, ["node", "salt"]
    )
    return (
        outgoing.repartition(tasks, "node", "salt").sortWithinPartitions(
            "node", "salt"
        ),
        salt_values,
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, given distinct edges (source, target) between the nodes.

    Dangling nodes distribute their score evenly over all nodes. That share and the teleport term are the same
    for every node, so they are tracked as one scalar and each iteration writes only the edge contributions.
    Edges are partitioned once, with high-degree sources salted; map-side aggregation handles skewed targets.
    """
    num_nodes = max(nodes.count(), 1)
    tasks = min(
        num_nodes // MIN_NODES_PER_TASK + 1,
        int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    outgoing, salt_values = partition_edges_with_salt(edges, tasks)
    outgoing.persist()
    contributions = nodes.select("node", F.lit(0.0).alias("received"))
    score = F.lit(1.0 / num_nodes)
    checkpointer = IterationCheckpointer("ranks")
    try:
        for _ in range(iterations):
            sources = contributions.withColumn("salt", F.explode(salt_values))
            by_target = outgoing.join(sources, ["node", "salt"], "left").groupBy(
                F.col("target").alias("node")
            )
            contributions, metrics = checkpointer.advance(
                by_target.agg(F.sum(score / F.col("degree")).alias("received")),
                linked=total("received"),
            )
            score = (
                1.0 - damping * metrics["linked"]
            ) / num_nodes + damping * F.zeroifnull("received")
    finally:
        outgoing.unpersist()
    return nodes.join(contributions, "node", "left").select(
        "node", score.alias("score")
    )
