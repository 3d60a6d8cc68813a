"""Connected components over integer node ids, optimized for graphs made up mostly of stars."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.operators.hot_keys import skew_join
from tallylake.sources.scratch import materialize, materialize_with_metrics

# Once contraction leaves at most this many edges, a single union-find task finishes in about a
# second what would otherwise take several more iterations.
MAX_UNION_FIND_EDGES = 200_000


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its ``label``, if it has one."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS _label")
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def find_connected_components(
    edges: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return each ``node`` and its component ``label``, given materialized edges (``a``, ``b``).

    Each iteration contracts every node into a neighbour or itself. The first picks the smallest id,
    which resolves any star centred on its smallest node. Later iterations pick the minimum under a
    reseeded hash, so the iteration count is logarithmic for any graph. Each label is the id of a
    node in the component.
    """
    label_maps, edge_count = [], None
    while edge_count is None or edge_count > max_union_find_edges:
        adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
        rank = (
            F.xxhash64(F.lit(len(label_maps)), "near") if label_maps else F.col("near")
        )
        labels = materialize(
            adjacency.groupBy("node").agg(F.min_by("near", rank).alias("label"))
        )
        label_maps.append(labels)
        contracted = relabel(relabel(edges, "a", labels), "b", labels).filter("a != b")
        distinct_edges = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, metrics = materialize_with_metrics(distinct_edges, links=F.count("*"))
        edge_count = metrics["links"]
    if edge_count:
        label_maps.append(
            edges.coalesce(1).mapInArrow(_union_find, "node bigint, label bigint")
        )
    composed = reduce(
        lambda acc, label_map: relabel(label_map, "label", acc), reversed(label_maps)
    )
    return composed if len(label_maps) == 1 else materialize(composed)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            parents[high] = low
    columns = list(parents), list(map(find_root, parents))
    yield pa.record_batch(
        [pa.array(column, pa.int64()) for column in columns], ["node", "label"]
    )


register_pickle_by_value(__name__)
