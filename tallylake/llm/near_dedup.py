"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification.

Identical texts are first collapsed into one *node*. Nodes whose signatures match on a whole band
share a *bucket*. Two nodes have an edge if they share a bucket and their exact similarity meets the
threshold, and each connected component is a cluster. The clusters are found without enumerating
every pair in a bucket, and without missing any match:

1. Each member is compared with the bucket's smallest node, its *pivot*. This does most merges.
2. A bucket is *unresolved* if its other members still span several clusters. They are compared in
   tiles of bounded size, skipping same-cluster pairs and returning only edges that merge clusters.
3. Before step 2, oversized buckets are pruned of members that provably cannot match another cluster
   because too much of their text is unique to their own, such as pages sharing only boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.arrow import register_pickle_by_value
from tallylake.llm.arrays import matrix_to_list_array
from tallylake.llm.batches import map_slices
from tallylake.llm.components import find_connected_components, relabel
from tallylake.llm.prob_minhash import TOLERANCE, Shingles, hash_bands
from tallylake.operators.hot_keys import skew_join
from tallylake.operators.key_filter import bloom_filter_join
from tallylake.sources.scratch import materialize, materialize_with_metrics

_DOCUMENT_KEY = ("doc_id", "digest")
# Estimated overhead of each tile member, on top of its text size.
_MEMBER_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_size) ** bands``. By
    default that is three in a million at the threshold. ``block_bytes`` is the size of each of a
    tile's two blocks; it does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    block_bytes: int = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (the cluster's smallest id) and ``class_size``.

    Texts are lowercased and split on ASCII whitespace, and shingles are weighted by their frequency
    in the text. A text shorter than one shingle matches only texts with the same words, so null,
    empty and blank texts form one cluster. Rows are clustered by text regardless of id;
    ``class_id`` is null only if every id in the cluster is null.
    """
    clusters = _assign_clusters(docs, config)
    return clusters.selectExpr("doc_id", "keeper.doc_id AS class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id (nulls last) from each cluster, unchanged."""
    is_canonical = F.expr("doc_id <=> keeper.doc_id AND digest = keeper.digest")
    grouped = (
        _assign_clusters(docs, config).filter("class_size > 1").groupBy(*_DOCUMENT_KEY)
    )
    key_counts = grouped.agg(
        F.bool_or(is_canonical).alias("is_kept"), F.count("*").alias("copies")
    )
    duplicate_keys = materialize(key_counts.filter("NOT is_kept OR copies > 1"))

    keyed_docs = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
    canonical_copies = bloom_filter_join(
        keyed_docs, duplicate_keys.filter("is_kept"), _DOCUMENT_KEY, "left_semi"
    )
    unique_docs = bloom_filter_join(
        keyed_docs, duplicate_keys, _DOCUMENT_KEY, "left_anti"
    )
    return unique_docs.union(
        canonical_copies.dropDuplicates(list(_DOCUMENT_KEY))
    ).select("row.*")


def _document_key_columns() -> tuple[Column, Column]:
    digest = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    return F.col("doc_id").cast("bigint").alias("doc_id"), digest.alias("digest")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key with its cluster's canonical key (``keeper``) and ``class_size``."""
    texts = docs.select(*_document_key_columns(), "text")
    doc_buckets = materialize(_compute_lsh_buckets(texts, config))
    distinct_texts = doc_buckets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    # Only one attempt per task is committed, so node ids stay unique across task retries.
    nodes = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id())
    )

    labelled = nodes.selectExpr(*_DOCUMENT_KEY, "copies", "node AS label")
    for label_mapping in _build_label_mappings(nodes, texts, config):
        labelled = relabel(labelled, "label", label_mapping)
    canonical_key = F.min(F.struct(F.isnull("doc_id"), *_DOCUMENT_KEY)).alias("keeper")
    cluster_stats = labelled.groupBy("label").agg(
        canonical_key, F.sum("copies").alias("class_size")
    )
    clusters_by_digest = skew_join(
        labelled.select("digest", "label"), cluster_stats, ["label"]
    )
    return skew_join(doc_buckets.select(*_DOCUMENT_KEY), clusters_by_digest, ["digest"])


def _compute_lsh_buckets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_buckets(batch: pa.RecordBatch):
        shingles = Shingles.of(batch["text"], config.shingle_words)
        signatures = shingles.signatures(config.bands * config.band_size)
        return [matrix_to_list_array(hash_bands(signatures, config.bands))]

    return map_slices(
        texts, compute_buckets, "buckets array<bigint>", _DOCUMENT_KEY, 1 << 18
    )


def _build_label_mappings(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> list[DataFrame]:
    """Return label mappings that, applied in order, map each node to its cluster."""
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    node_ranges = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = materialize(node_ranges.filter("pivot != last").drop("last"))
    members = materialize(bloom_filter_join(node_buckets, pivots, ["bucket"]))

    member_keys = nodes.select(*_DOCUMENT_KEY, "node").join(
        members.select("node").distinct(), "node"
    )
    member_texts = bloom_filter_join(
        texts, materialize(member_keys), _DOCUMENT_KEY
    ).select("node", "text")
    node_texts = materialize(member_texts.dropDuplicates(["node"]))

    non_pivots = members.filter("node != pivot")
    label_mapping = find_connected_components(
        _find_pivot_edges(non_pivots, node_texts, config)
    )
    labelled = relabel(
        non_pivots.selectExpr("bucket", "node", "node AS label"), "label", label_mapping
    )
    edges, metrics = materialize_with_metrics(
        _find_remaining_edges(labelled, node_texts, config), links=F.count("*")
    )
    return (
        [label_mapping, find_connected_components(edges)]
        if metrics["links"]
        else [label_mapping]
    )


def _find_pivot_edges(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def score_pairs(batch: pa.RecordBatch):
        texts = pa.concat_arrays([batch["text"], batch["pivot_text"]])
        encoded = texts.fill_null("").dictionary_encode()
        shingles = Shingles.of(encoded.dictionary, config.shingle_words)
        return [
            list(map(shingles.similarity, *encoded.indices.to_numpy().reshape(2, -1)))
        ]

    pivots = node_texts.selectExpr(
        "node AS pivot", "make_valid_utf8(text) AS pivot_text"
    )
    pairs = members.select("node", "pivot").distinct().join(node_texts, "node")
    pairs = skew_join(pairs, pivots, ["pivot"])
    scored_pairs = map_slices(
        pairs, score_pairs, "similarity double", ["node", "pivot"]
    )
    matches = scored_pairs.filter(F.col("similarity") >= config.threshold - TOLERANCE)
    return materialize(matches.selectExpr("pivot AS a", "node AS b"))


def _find_remaining_edges(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between the cluster labels of similar members that share a bucket."""
    sizes = node_texts.selectExpr(
        "node", f"nvl(octet_length(text), 0) + {_MEMBER_BYTES} AS bytes"
    )
    members, has_oversized_bucket = _find_unresolved_members(
        members.join(sizes, "node"), config
    )
    if has_oversized_bucket:
        oversized = members.filter("minor_blocks > 1")
        candidates = oversized.join(
            _filter_candidate_nodes(oversized, node_texts, config), "node", "left_semi"
        )
        members, _ = _find_unresolved_members(
            candidates.unionByName(members.filter("minor_blocks = 1")), config
        )

    # Minor blocks are numbered first, and each is paired with itself and every later block, so
    # major blocks (those of the largest cluster) are never compared with each other.
    blocked_members = members.withColumn(
        "block",
        F.expr("""if(label = major, minor_blocks + pmod(xxhash64(node), major_blocks),
                     pmod(xxhash64(node), minor_blocks))"""),
    ).join(node_texts, "node")
    last_partner = "minor_blocks - 1 + if(label = major, 0, major_blocks)"
    tiles = blocked_members.selectExpr(
        "*", f"explode(sequence(0, {last_partner})) AS partner"
    ).selectExpr(
        *("bucket", "label", "text"),
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block <= partner AS is_low",
        "block >= partner AS is_high",
    )
    by_tile = tiles.groupBy("bucket", "low", "high")
    return by_tile.applyInArrow(
        lambda tile: _find_tile_edges(tile, config), "a bigint, b bigint"
    )


def _find_unresolved_members(
    members: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, bool]:
    """Return the members of unresolved buckets, and whether any bucket is oversized.

    Each row includes the label of its bucket's largest cluster (``major``) and the block counts for
    that cluster (``major_blocks``) and for the rest of the bucket (``minor_blocks``).
    """
    members = materialize(members.select("bucket", "node", "label", "bytes"))
    cluster_sizes = members.groupBy("bucket", "label").agg(
        F.sum("bytes").alias("bytes")
    )
    bucket_stats = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("bytes", "label")).label.alias("major"),
        F.ceil(F.max("bytes") / config.block_bytes).alias("major_blocks"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / config.block_bytes).alias(
            "minor_blocks"
        ),
    )
    unresolved, metrics = materialize_with_metrics(
        skew_join(members, bucket_stats.filter("minor_blocks > 0"), ["bucket"]),
        crowded=F.count_if(F.col("minor_blocks") > 1),
    )
    return unresolved, metrics["crowded"] > 0


def _filter_candidate_nodes(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return nodes with enough weight on shingles that also occur in another of these clusters.

    The similarity of two texts is at most the fraction of either text's weight on shared shingles.
    """

    def explode_shingles(batch: pa.RecordBatch):
        shingles = Shingles.of(batch["text"], config.shingle_words)
        rows = shingles.names.owners()
        hashes = shingles.names.values.view(np.int64)
        return (
            batch["node"].take(rows),
            batch["label"].take(rows),
            hashes,
            shingles.shares,
        )

    texts = members.select("node", "label").distinct().join(node_texts, "node")
    output_schema = "node bigint, label bigint, shingle bigint, share double"
    shingles = materialize(map_slices(texts, explode_shingles, output_schema))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("is_shared")
    )
    shared_shingles = skew_join(
        shingles, shingle_flags.filter("is_shared"), ["shingle"]
    )
    shared_weights = shared_shingles.groupBy("node").agg(F.sum("share").alias("share"))
    return shared_weights.filter(F.col("share") >= config.threshold - TOLERANCE)


def _find_tile_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the edges between the cluster labels in a tile's two blocks."""
    shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
    labels = tile["label"].to_numpy().copy()
    min_similarity = config.threshold - TOLERANCE
    is_candidate = np.outer(tile["is_low"].to_numpy(), tile["is_high"].to_numpy())
    is_candidate &= (shingles.upper_bounds() >= min_similarity) & (
        labels[:, None] != labels
    )
    edges = []
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
            if labels[j] != labels[i] and shingles.similarity(i, j) >= min_similarity:
                edges.append((labels[i], labels[j]))
                labels[labels == labels[j]] = labels[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


register_pickle_by_value(__name__)
