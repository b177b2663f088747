"""Exact similarity verification within LSH buckets, without materializing candidate pairs.

Texts are compared in tiles (groups of bounded size). Each tile emits only a duplicate class label
per text.

1. Texts are assigned to tiles by the minimum node id they share a bucket with. This merges nearly
   all true duplicate groups, however large, with a single shuffle of their texts.
2. A bucket is unresolved if it spans multiple classes and tiles. Its texts are pruned if they have
   too much unique content to reach the threshold, e.g. when they only quote a common passage.
3. The rest of the bucket is split into parts, and each part outside its largest class is compared
   with all other parts. Every similar pair thus ends up in one class, regardless of bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clicktide.llm import arrays
from clicktide.llm.dart_minhash import WeightedSets, weighted_shingles
from clicktide.llm.tasks import Rows, map_blocks, map_groups
from clicktide.operators.skew import Lookup
from clicktide.workspace import materialize

# Bytes added to the size of each text, which also caps the number of texts per tile.
TEXT_OVERHEAD = 4096

# Approximate number of texts replicated to every tile of a multi-tile group to connect the tiles.
_NUM_ANCHORS = 6
_POSTING_DTYPE = np.dtype([("shingle", "u8"), ("node", "i8"), ("weight", "f8")])
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are similar if the weighted Jaccard similarity of their shingles is at least
    ``threshold``. Shingle weight is ``count ** weight_power``: 1 compares multisets and 0 sets.
    A pair with similarity s shares no bucket with probability ``(1 - s ** band_width) ** bands``,
    which by default is 3 in a million at the threshold. ``tile_bytes`` does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weight_power: float = 1.0
    bands: int = 32
    band_width: int = 5
    tile_bytes: int = 2 * 2**20

    def shingles(self, texts: pa.Array) -> WeightedSets:
        return weighted_shingles(texts, self.shingle_words, self.weight_power)


def find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (``source``, ``target``) edges connecting all similar nodes that share a bucket.

    ``members`` has one row per ``bucket`` and ``node``, with the bucket's ``leader`` and the node's
    ``size``. ``texts`` has each node's ``text`` and ``weight``. Both are scanned multiple times.
    """
    clustered = materialize(
        _cluster_tiles(_build_initial_tiles(members, similarity), texts, similarity)
    )
    edges = clustered.select("node", "label")

    assignments = clustered.groupBy("node").agg(
        F.min("label").alias("label"), F.min("tile").alias("tile")
    )
    labelled = members.join(assignments, "node")
    is_unresolved = (F.min("label") < F.max("label")) & (F.min("tile") < F.max("tile"))
    unresolved_buckets = (
        labelled.groupBy("bucket").agg(is_unresolved.alias("open")).filter("open")
    )
    bucket_lookup = Lookup.shuffled(members, ["bucket"])
    unresolved = materialize(bucket_lookup.join(labelled, unresolved_buckets, "inner"))

    total_bytes = (
        unresolved.select("node", "size").distinct().agg(F.sum("size")).first()[0]
    )
    if total_bytes:
        unresolved_texts = materialize(texts.join(unresolved, "node", "left_semi"))
        prunable_nodes = _find_prunable_nodes(unresolved_texts, total_bytes, similarity)
        remaining = materialize(unresolved.join(prunable_nodes, "node", "left_anti"))
        tiles = _build_cross_tiles(
            _merge_buckets_by_class(remaining, bucket_lookup, similarity), similarity
        )
        edges = edges.union(
            _cluster_tiles(tiles, unresolved_texts, similarity).select("node", "label")
        )
    return edges.toDF("source", "target")


def _num_parts(size: Column, similarity: SimilarityConfig) -> Column:
    return ceil(size / similarity.tile_bytes)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _build_initial_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    nodes = materialize(
        members.groupBy("node").agg(
            F.min("leader").alias("leader"), F.min("size").alias("size")
        )
    )
    # Cap the part count so anchors don't outnumber a tile's own texts, even when texts are huge.
    n_parts = least(
        _num_parts(F.sum("size"), similarity), ceil(F.count("*") / _NUM_ANCHORS)
    )
    groups = nodes.groupBy("leader").agg(
        n_parts.alias("parts"), F.count("*").alias("nodes")
    )
    is_anchor = pmod(xxhash64("node", "leader"), "nodes") < _NUM_ANCHORS
    assigned_part = pmod(xxhash64("node"), "parts")
    parts = when(is_anchor, _index_range(col("parts"))).otherwise(array(assigned_part))
    return (
        Lookup.shuffled(nodes, ["leader"])
        .join(nodes, groups)
        .withColumn("part", explode(parts))
        .select(xxhash64("leader", "part"), "node", "node", is_anchor)
        .toDF("tile", "node", "label", "anchor")
    )


def _compute_bucket_layouts(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each multi-class bucket's ``largest`` class and the part counts in and outside it."""
    largest = F.max(struct("size", "label"))
    return (
        members.groupBy("bucket", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            largest["label"].alias("largest"),
            _num_parts(largest["size"], similarity).alias("inner"),
            _num_parts(F.sum("size") - largest["size"], similarity).alias("outer"),
        )
        .filter(col("outer") > 0)
    )


def _merge_buckets_by_class(
    members: DataFrame, bucket_lookup: Lookup, similarity: SimilarityConfig
) -> DataFrame:
    """Merge buckets dominated by the same large class to avoid shuffling its texts once per band."""
    merged_bucket = when(col("inner") > 1, xxhash64("largest")).otherwise(col("bucket"))
    with_layout = bucket_lookup.join(
        members, _compute_bucket_layouts(members, similarity), "inner"
    )
    return materialize(
        with_layout.select(
            merged_bucket.alias("bucket"), "node", "label", "size"
        ).distinct()
    )


def _build_cross_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles from pairs of parts. Parts outside a bucket's largest class are numbered first."""
    inner = col("inner")
    outer = col("outer")
    node_hash = xxhash64("node")
    in_largest = col("label") == col("largest")
    part = when(in_largest, outer + pmod(node_hash, inner)).otherwise(
        pmod(node_hash, outer)
    )
    other_parts = array_remove(
        _index_range(when(in_largest, outer).otherwise(outer + inner)), part
    )
    tile = xxhash64("bucket", least(part, "other"), greatest(part, "other"))
    return (
        Lookup.shuffled(members, ["bucket"])
        .join(members, _compute_bucket_layouts(members, similarity), "inner")
        .withColumn("other", explode(other_parts))
        .select(tile.alias("tile"), "node", "label", in_largest.alias("anchor"))
    )


def _find_prunable_nodes(
    texts: DataFrame, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes of ``texts`` whose unique shingle weight is too high to reach the threshold."""
    n_buckets = total_bytes // similarity.tile_bytes + 1

    def deduplicate_shingles(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        return first_idx, counts == 1

    def emit_postings(_: int, block: pa.RecordBatch) -> Iterator[Rows]:
        sets = similarity.shingles(block["text"])
        first_idx, is_unique = deduplicate_shingles(sets.element)
        # A shingle shared within the block is emitted once, with zero weight.
        columns = (
            sets.element[first_idx],
            block["node"].to_numpy()[sets.text[first_idx]],
        )
        postings = np.rec.fromarrays(
            [*columns, sets.weight[first_idx] * is_unique], _POSTING_DTYPE
        )
        yield [
            {"bucket": bucket, "holdings": arrays.pack(postings[indices])}
            for bucket, indices in arrays.iter_group_indices(
                postings["shingle"] % n_buckets
            )
        ]

    def sum_unique_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        postings = np.empty(0, _POSTING_DTYPE)
        for batch in batches:
            unpacked = (
                arrays.unpack(packed, _POSTING_DTYPE)
                for packed in batch["holdings"].to_pylist()
            )
            postings = np.concatenate([postings, *unpacked])
            first_idx, is_unique = deduplicate_shingles(postings["shingle"])
            postings = postings[first_idx]
            postings["weight"] *= is_unique
        postings = postings[postings["weight"] > 0]
        nodes, inverse_idx = np.unique(postings["node"], return_inverse=True)
        yield {"node": nodes, "own": np.bincount(inverse_idx, postings["weight"])}

    packed_postings = map_blocks(
        texts, emit_postings, "bucket long, holdings binary", similarity.tile_bytes, 512
    )
    unique_weights = map_groups(
        packed_postings, "bucket", sum_unique_weights, "node long, own double"
    )
    max_unique_weight = (1 - similarity.threshold + _ROUNDING_TOLERANCE) * col("weight")
    totals = unique_weights.groupBy("node").agg(F.sum("own").alias("own"))
    return (
        totals.join(texts, "node").filter(col("own") > max_unique_weight).select("node")
    )


def _cluster_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Relabel each ``node`` in each ``tile`` with its class's first label, sorting anchors first."""

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        tile = pa.concat_batches(list(batches))
        tile = tile.sort_by([("anchor", "descending"), ("label", "ascending")])
        labels = tile["label"].to_numpy()
        _, first_idx, inverse_idx = np.unique(
            labels, return_index=True, return_inverse=True
        )
        classes = _merge_similar_classes(
            similarity.shingles(tile["text"]),
            first_idx[inverse_idx],
            similarity.threshold,
        )
        yield {"tile": tile["tile"], "node": tile["node"], "label": labels[classes]}

    tiles_with_text = tiles.join(texts.select("node", "text").hint("merge"), "node")
    return map_groups(
        tiles_with_text, "tile", relabel, "tile long, node long, label long"
    )


def _merge_similar_classes(
    sets: WeightedSets, classes: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the ``classes`` of similar texts. Texts already in the same class are not compared."""
    totals = sets.totals()
    codes = pa.array(sets.element).dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(codes)
    is_shared = doc_freq[codes] > 1
    codes = codes[is_shared]
    weights = sets.weight[is_shared]
    text_idx = sets.text[is_shared]
    lengths = np.bincount(text_idx, minlength=sets.n_texts)
    offsets = arrays.offsets(lengths)
    shared_weight = np.bincount(text_idx, weights, sets.n_texts)

    def jaccard(overlap: np.ndarray, query: int, others: np.ndarray) -> np.ndarray:
        return overlap / (totals[query] + totals[others] - overlap)

    query_weights = np.zeros(len(doc_freq))
    candidates = np.flatnonzero(
        shared_weight / totals >= threshold - _ROUNDING_TOLERANCE
    )
    for next_idx, query in enumerate(candidates, 1):
        others = candidates[next_idx:][classes[candidates[next_idx:]] != classes[query]]
        upper_bound = jaccard(
            np.minimum(shared_weight[query], shared_weight[others]), query, others
        )
        others = others[upper_bound >= threshold - _ROUNDING_TOLERANCE]
        if not len(others):
            continue
        query_slice = slice(*offsets[query : query + 2])
        other_idx = arrays.concat_ranges(offsets[others], lengths[others])
        query_weights[codes[query_slice]] = weights[query_slice]
        min_weights = np.minimum(query_weights[codes[other_idx]], weights[other_idx])
        query_weights[codes[query_slice]] = 0
        overlap = np.add.reduceat(min_weights, arrays.offsets(lengths[others])[:-1])
        matched_classes = classes[
            np.append(others[jaccard(overlap, query, others) >= threshold], query)
        ]
        classes[np.isin(classes, matched_classes)] = matched_classes.min()
    return classes
