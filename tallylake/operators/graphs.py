"""Algorithms for per-tenant graphs of any size and depth, keyed by ``tenant_id`` and a string ``id``.

Both algorithms take O(log n) iterations, where n is the size of the largest component. Each
iteration is materialized to truncate the query plan, and converged nodes are excluded from later ones.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.sources.scratch import materialize, materialize_with_metrics

NODE_KEY = ("tenant_id", "id")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its ``label``, if it has one."""
    lookup = labels.selectExpr("tenant_id", f"id AS {column}", "label AS _label")
    joined = skew_join(df, lookup, ("tenant_id", column), "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a != b").selectExpr(
        "tenant_id", "least(a, b) a", "greatest(a, b) b"
    )
    materialized, metrics = materialize_with_metrics(
        undirected.distinct(), links=F.count("*")
    )
    return materialized, metrics["links"]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum id in each node's connected component, and ``component_size``.

    ``edges`` connect nodes ``a`` and ``b``. Each iteration merges every node into the neighbour (or
    itself) with the lowest seeded hash, until no edges remain. This is randomised contraction
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    label_maps = []
    edges, edge_count = _materialize_edges(edges)
    while edge_count:
        adjacency = edges.selectExpr(
            "tenant_id", "stack(4, a, a, a, b, b, a, b, b) AS (id, near)"
        )
        priority = F.struct(F.xxhash64(F.lit(len(label_maps)), "near"), "near")
        labels = materialize(
            adjacency.groupBy(*NODE_KEY).agg(F.min(priority).near.alias("label"))
        )
        label_maps.append(labels)
        edges, edge_count = _materialize_edges(
            _relabel(_relabel(edges, "a", labels), "b", labels)
        )

    labelled = nodes.withColumn("label", F.col("id"))
    if label_maps:
        # Later iterations have fewer rows, so compose the label mappings in reverse order.
        final_labels = reduce(
            lambda acc, label_map: _relabel(label_map, "label", acc),
            reversed(label_maps),
        )
        labelled = materialize(_relabel(labelled, "label", final_labels))
    components = labelled.groupBy("tenant_id", "label").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labelled, components, ("tenant_id", "label")).drop("label")


def aggregate_hierarchy(nodes: DataFrame) -> DataFrame:
    """Compute each node's ``root`` and ``depth``, and the ``size`` and total ``weight`` of its subtree.

    ``nodes`` must have a ``weight`` and a ``parent``, which is null or another node. If a node's
    ancestor chain reaches a cycle, its root and depth are null. The subtree of a node on a cycle
    includes every node that leads to that cycle.

    Uses pointer doubling. Before the iteration with ``reach`` 2^k, ``jump`` is the ancestor at
    exactly that distance, and the sums cover all descendants at a smaller distance. The state
    therefore has one row per node rather than one per node-ancestor pair.
    """
    state = nodes.selectExpr(
        *NODE_KEY,
        "parent AS jump",
        "if(parent IS NULL, id, NULL) AS root",
        "if(parent IS NULL, 0L, NULL) AS depth",
        "1L AS size",
        "weight",
        "weight AS own_weight",
        "id AS least_ahead",
    )
    state = materialize(state)
    converged = []
    previous_target_count = None
    for k in count():
        state, metrics = materialize_with_metrics(
            _pointer_jumping_step(state, reach=2**k),
            jumping=F.count("jump"),
            targets=F.count_if("is_target"),
            unsettled=F.expr("count_if(is_target AND is_unsettled)"),
        )
        # Once the set of jump targets stops shrinking, it contains exactly the nodes on cycles.
        only_cycles_remain = (
            metrics["targets"] == previous_target_count and not metrics["unsettled"]
        )
        if only_cycles_remain or not metrics["jumping"]:
            break
        previous_target_count = metrics["targets"]
        converged.append(state.filter("jump IS NULL AND NOT is_target"))
        state = state.filter("jump IS NOT NULL OR is_target")
    parts = [
        *converged,
        state.filter("jump IS NULL OR NOT is_target"),
        _compute_cycle_totals(state),
    ]
    results = [
        part.select(*NODE_KEY, "root", "depth", "size", "weight") for part in parts
    ]
    return reduce(DataFrame.union, results)


def _pointer_jumping_step(state: DataFrame, reach: int) -> DataFrame:
    """Propagate each node's sums to its ``jump`` ancestor and double its pointer distance."""
    ancestors = state.select(
        "tenant_id",
        F.col("id").alias("jump"),
        F.struct("jump", "root", "depth", "least_ahead").alias("ahead"),
    )
    descendant_sums = (
        state.filter("jump IS NOT NULL")
        .groupBy("tenant_id", F.col("jump").alias("id"))
        .agg(
            F.try_sum("size").alias("more_size"),
            F.try_sum("weight").alias("more_weight"),
        )
        .withColumn("is_handed", F.lit(True))
    )
    joined = skew_join(state, ancestors, ("tenant_id", "jump"), "left").join(
        descendant_sums, list(NODE_KEY), "left"
    )
    return joined.selectExpr(
        *NODE_KEY,
        "ahead.jump",
        "coalesce(root, ahead.root) AS root",
        f"coalesce(depth, ahead.depth + {reach}) AS depth",
        "try_add(size, coalesce(more_size, 0)) AS size",
        "try_add(weight, coalesce(more_weight, 0)) AS weight",
        "own_weight",
        "least(least_ahead, ahead.least_ahead) AS least_ahead",
        "is_handed IS NOT NULL AS is_target",
        "least_ahead != ahead.least_ahead AS is_unsettled",
    )


def _compute_cycle_totals(state: DataFrame) -> DataFrame:
    """Recompute size and weight for nodes on cycles, which pointer doubling overcounts."""
    rootless_nodes = state.filter("jump IS NOT NULL")
    cycle_nodes = rootless_nodes.filter("is_target").selectExpr(
        *NODE_KEY, "root", "depth", "least_ahead AS loop"
    )
    target_totals = rootless_nodes.groupBy("tenant_id", F.col("jump").alias("id")).agg(
        F.count("*").alias("size"), F.sum("own_weight").alias("weight")
    )
    cycle_totals = (
        target_totals.join(cycle_nodes, list(NODE_KEY))
        .groupBy("tenant_id", "loop")
        .agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    )
    return skew_join(cycle_nodes, cycle_totals, ("tenant_id", "loop"))
