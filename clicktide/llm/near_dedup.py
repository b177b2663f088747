"""Near-duplicate detection using locality-sensitive hashing (LSH) of DartMinHash signatures.

Exact duplicates are first collapsed into one node. Nodes that match in a signature band share a
bucket, and ``bucket_links`` verifies their exact similarity. The duplicate classes are the
connected components of the resulting similarity graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
)

from clicktide.llm import arrays
from clicktide.llm.bloom import BlockedBloomFilter
from clicktide.llm.bucket_links import (
    TEXT_OVERHEAD,
    SimilarityConfig,
    find_similarity_edges,
)
from clicktide.llm.dart_minhash import compute_band_hashes, compute_signatures
from clicktide.llm.documents import (
    KEY,
    KEY_SCHEMA,
    keyed,
    original_id,
    unique_column_name,
    join_document_results,
)
from clicktide.llm.tasks import Rows, map_blocks
from clicktide.operators.graph import connected_components
from clicktide.operators.skew import Lookup, with_group_value
from clicktide.workspace import materialize

_BLOCK_BYTES = 2**20
# Together these two hashes form a 128-bit fingerprint of the text.
_CONTENT_KEY = ["digest", "second_digest"]


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in a document's duplicate class, and a ``kept`` flag.

    A class is a connected component of similar documents. The one with the lowest id is ``kept``,
    with ties broken by text hash. Edges have no false positives; see ``SimilarityConfig`` for the
    false negative rate at the threshold.

    A text without words only matches identical texts, and a null text is treated as empty. See
    ``documents`` for the handling of ids, duplicate rows and column name collisions.
    """
    return join_document_results(
        docs,
        _assign_duplicate_classes(docs, similarity),
        lambda result: {
            "class_id": original_id(result["class_id"]),
            "kept": result["kept"],
        },
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``mark_near_duplicates`` class, even if input rows are duplicated."""
    class_col = unique_column_name(docs, "class")
    class_info = col(class_col)
    representatives = _assign_duplicate_classes(docs, similarity).filter("kept")
    marked = join_document_results(
        docs, representatives, lambda result: {class_col: result}
    )
    deduplicated = marked.filter(class_info["rows"] > 1).dropDuplicates([class_col])
    return marked.filter(class_info["rows"] == 1).union(deduplicated).drop(class_col)


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the row count (``rows``), ``class_id`` and ``kept`` flag for each ``KEY``."""
    texts = keyed(docs)
    hashed = materialize(_compute_lsh_buckets(texts, similarity))
    content_aggs = (first(name).alias(name) for name in ("size", "weight", "buckets"))
    nodes = materialize(
        hashed.groupBy(*_CONTENT_KEY)
        .agg(F.min("id").alias("id"), *content_aggs)
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_find_shared_bucket_members(nodes))
    candidates = materialize(_join_member_texts(nodes, members, texts))
    components = connected_components(
        find_similarity_edges(members, candidates, similarity)
    )

    node_components = nodes.join(components, "node", "left").select(
        "node", "id", *_CONTENT_KEY, coalesce("component", "node").alias("component")
    )
    with_representative = with_group_value(
        node_components, "component", "first", F.min, struct(*KEY), "node"
    )
    assignments = Lookup.shuffled(hashed, _CONTENT_KEY).join(
        hashed, with_representative.select(*_CONTENT_KEY, "first")
    )
    return assignments.groupBy(*KEY).agg(
        count("*").alias("rows"),
        F.min("first.id").alias("class_id"),
        bool_or(col("first") == struct(*KEY)).alias("kept"),
    )


def _compute_lsh_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's total shingle ``weight`` and LSH ``buckets``. Blank texts have no buckets."""
    passthrough_cols = [*KEY, "second_digest", "size"]

    def hash_block(_: int, block: pa.RecordBatch) -> Iterator[Rows]:
        sets = similarity.shingles(block["text"])
        weight = sets.totals()
        signatures = compute_signatures(sets, similarity.bands * similarity.band_width)[
            weight > 0
        ]
        offsets = arrays.offsets(np.where(weight > 0, similarity.bands, 0))
        buckets = pa.ListArray.from_arrays(
            offsets, compute_band_hashes(signatures, similarity.bands).ravel()
        )
        yield {name: block[name] for name in passthrough_cols} | {
            "weight": weight,
            "buckets": buckets,
        }

    with_metadata = texts.withColumns(
        {
            "second_digest": xxhash64(lit(1), "text"),
            "size": octet_length("text").cast("long") + TEXT_OVERHEAD,
        }
    )
    schema = f"{KEY_SCHEMA}, second_digest long, size long, weight double, buckets array<long>"
    return map_blocks(with_metadata, hash_block, schema, _BLOCK_BYTES, TEXT_OVERHEAD)


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``leader``, ``node`` and ``size`` for each member of a multi-node bucket."""
    node_buckets = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("nodes"))
        .filter("nodes > 1")
        .drop("nodes")
    )
    return Lookup.shuffled(node_buckets, ["bucket"]).join(
        node_buckets, shared_buckets, "inner"
    )


def _join_member_texts(
    nodes: DataFrame, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the ``text`` and ``weight`` of each node in ``members``.

    A Bloom filter drops nearly all other texts before the shuffle.
    """
    member_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "node", "weight", *KEY
    )
    member_nodes = materialize(member_nodes)
    probed = BlockedBloomFilter.of(member_nodes, struct(*KEY)).probe(
        texts, struct(*KEY), "possible"
    )
    candidates = probed.filter("possible").dropDuplicates(KEY)
    return candidates.join(member_nodes.hint("merge"), KEY).select(
        "node", "weight", "text"
    )
