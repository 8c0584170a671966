"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

BagMinHash signatures are split into LSH bands, and documents that share a band share a bucket.
Two documents in a bucket are linked if their exact multiset similarity reaches the threshold;
clusters are the connected components. A skewed bucket may hold a third of the corpus, so its pairs
are never materialised. Buckets are not capped either, but are resolved in four exact steps:

1. Deduplicate identical shingle bags, keeping one representative document for each.
2. Compare every bucket member with a pivot document, which links most true duplicates.
3. In buckets that still span several clusters, prune documents that have too few shingles in any
   other cluster. This removes candidates that only share a passage.
4. Compare the remaining documents tile by tile, skipping pairs within a bucket's largest cluster.
   Each tile returns a spanning forest. Only this step is quadratic, in the number of borderline
   documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    size,
    struct,
    xxhash64,
)

from tickerloom.llm import arrays
from tickerloom.llm.bagminhash import band_keys, shingle_bags, compute_signatures
from tickerloom.llm.components import connected_components
from tickerloom.llm.corpus import (
    document_key,
    keyed_texts,
    deduplicate_by_group,
    text_or_empty,
)
from tickerloom.llm.staging import Workspace, broadcast_if_small, checkpoint_table
from tickerloom.operators.joins import lookup_join

_CHUNK_BYTES, _CHUNK_ROWS = 512 * 1024, 256
_TILE_SHINGLES, _TILE_COLUMNS = 500_000, 2048
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE_FACTOR = 1 - 1e-12


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Banding misses a pair of similarity ``s`` with probability ``(1 - s ** band_slots) ** bands``:
    by default 6e-5 at 0.8, and 3e-7 at 0.85. ``tile_rows`` is the approximate number of documents
    on each side of a comparison tile and does not affect the results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    tile_rows: int = 1024


def near_duplicate_clusters(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each input row to a near-duplicate cluster.

    Returns ``doc_id``, ``n_shingles``, ``class_id``, ``class_size``, ``kept`` and ``doc``.
    ``class_id`` is the cluster's smallest document key (``doc``), and that document is ``kept``.

    Text is lowercased and split on ASCII whitespace. A text shorter than one shingle matches only
    texts with the same words, so null and blank texts form one cluster. Duplicate rows are all
    counted and get the same labels.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        document_key().alias("doc"),
        text_or_empty().alias("text"),
    )
    schema = (
        "doc_id long, doc long, n_shingles long, digest binary, buckets array<long>"
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(
            texts.mapInArrow(partial(_compute_sketches, similarity), schema)
        )
        deduped = workspace.store(
            sketches.groupBy("digest").agg(
                F.min("doc").alias("doc"),
                count("*").alias("rows"),
                first("buckets").alias("buckets"),
            )
        )
        clustered = _with_cluster_id(
            deduped.drop("buckets"),
            _find_cluster_roots(docs, deduped, similarity, workspace),
        )
        sizes = clustered.groupBy("class_id").agg(F.sum("rows").alias("class_size"))
        duplicates = clustered.filter("rows > 1 OR class_id != doc").select(
            "digest", "class_id"
        )
        labels = lookup_join(
            sketches.drop("buckets"), workspace.store(duplicates), "digest"
        )
        labels = labels.withColumn("class_id", coalesce("class_id", "doc"))
        return checkpoint_table(
            lookup_join(
                labels, workspace.store(sizes.filter("class_size > 1")), "class_id"
            ).select(
                "doc_id",
                "n_shingles",
                "class_id",
                coalesce("class_size", lit(1)).alias("class_size"),
                (col("class_id") == col("doc")).alias("kept"),
                "doc",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row, unchanged, per cluster found by :func:`near_duplicate_clusters`."""
    return deduplicate_by_group(
        docs, near_duplicate_clusters(docs, similarity).filter("class_size > 1")
    )


def _compute_sketches(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES, _CHUNK_ROWS):
        bags = shingle_bags(chunk["text"], similarity.shingle_words)
        signatures = compute_signatures(bags, similarity.bands * similarity.band_slots)
        keys = band_keys(signatures, similarity.bands)
        hashes, starts = bags.occurrences(), arrays.lengths_to_offsets(bags.sizes)[:-1]
        sums = [
            np.add.reduceat(values, starts) for values in (hashes, arrays.mix64(hashes))
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "doc": chunk["doc"],
                "n_shingles": bags.sizes,
                "digest": arrays.to_binary_array(
                    np.column_stack(sums), 2 * np.arange(len(chunk) + 1)
                ),
                "buckets": arrays.to_list_array(
                    keys.ravel(), np.full(len(chunk), similarity.bands)
                ),
            }
        )


def _find_cluster_roots(
    docs: DataFrame,
    deduped: DataFrame,
    similarity: SimilaritySettings,
    workspace: Workspace,
) -> DataFrame:
    """Run steps 2 to 4, mapping each distinct non-root bag (``node``) to its cluster's ``root``."""
    candidates = _find_candidate_buckets(deduped, workspace)
    bags = workspace.store(
        _build_shingle_bags(
            docs, candidates.filter("is_first").select("doc"), similarity
        )
    )
    # The member with the largest total bucket size tends to be the original the others derive from.
    pivot = max_by("doc", struct("company", "doc")).alias("pivot")
    pivots = workspace.store(candidates.groupBy("bucket").agg(pivot))
    members = lookup_join(candidates.select("bucket", "doc"), pivots, "bucket", "inner")
    roots = connected_components(
        _find_pivot_edges(members, bags, similarity.threshold), workspace
    )
    unresolved = _find_unresolved_members(
        members, roots, bags, similarity.threshold, workspace
    )
    if unresolved is None:
        return roots
    return connected_components(
        _find_edges_by_tile(unresolved, bags, similarity, workspace), workspace, roots
    )


def _find_candidate_buckets(deduped: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a row per ``bucket`` and ``doc`` for buckets with at least two documents.

    ``company`` is the total size of all such buckets that contain the document.
    """
    postings = deduped.select("doc", explode("buckets").alias("bucket"))
    bucket_sizes = workspace.store(
        postings.groupBy("bucket").count().filter("count > 1")
    )
    doc_window = Window.partitionBy("doc")
    return workspace.store(
        lookup_join(postings, bucket_sizes, "bucket", "inner").select(
            "bucket",
            "doc",
            F.sum("count").over(doc_window).alias("company"),
            (col("bucket") == F.min("bucket").over(doc_window)).alias("is_first"),
        )
    )


def _build_shingle_bags(
    docs: DataFrame, doc_keys: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build the ``bag`` of shingle occurrences for each ``doc`` in ``doc_keys``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
            bags = shingle_bags(chunk["text"], similarity.shingle_words)
            bag_array = arrays.to_list_array(
                bags.occurrences().view(np.int64), bags.sizes
            )
            yield pa.record_batch({"doc": chunk["doc"], "bag": bag_array})

    texts = keyed_texts(docs).join(broadcast_if_small(doc_keys), "doc", "left_semi")
    return texts.dropDuplicates(["doc"]).mapInArrow(
        shingle_batches, "doc long, bag array<long>"
    )


def _find_pivot_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    pairs = members.filter("doc != pivot").select("doc", "pivot").distinct()
    bag_pairs = lookup_join(
        pairs.join(bags, "doc"), bags.toDF("pivot", "other"), "pivot", "inner"
    )
    min_overlap = (
        _ROUNDING_TOLERANCE_FACTOR
        * threshold
        / (1 + threshold)
        * (size("bag") + size("other"))
    )
    similar_pairs = bag_pairs.filter(
        size(array_intersect("bag", "other")) >= min_overlap
    )
    return similar_pairs.selectExpr("doc AS a", "pivot AS b")


def _with_cluster_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(roots.toDF("doc", "class_id")), "doc", "left")
    return joined.withColumn("class_id", coalesce("class_id", "doc"))


def _filter_multi_cluster_keys(
    df: DataFrame, key: str, workspace: Workspace
) -> DataFrame:
    """Keep rows whose ``key`` occurs with more than one ``class_id``."""
    key_flags = df.groupBy(key).agg(
        (F.min("class_id") < F.max("class_id")).alias("several")
    )
    return lookup_join(
        df, workspace.store(key_flags.filter("several").select(key)), key, "inner"
    )


def _find_unresolved_members(
    members: DataFrame,
    roots: DataFrame,
    bags: DataFrame,
    threshold: float,
    workspace: Workspace,
) -> DataFrame | None:
    """Return members that may still link clusters, with ``class_id`` and bag ``size``, or None."""
    non_pivots = _with_cluster_id(members.filter("doc != pivot").drop("pivot"), roots)
    candidates = workspace.store(
        _filter_multi_cluster_keys(non_pivots, "bucket", workspace)
    )
    if not candidates.count():
        return None
    candidate_bags = bags.join(
        broadcast_if_small(candidates.select("doc")), "doc", "left_semi"
    )
    shingles = workspace.store(_with_cluster_id(candidate_bags, roots)).select(
        "doc", "class_id", size("bag").alias("size"), explode("bag").alias("shingle")
    )
    shared_counts = (
        _filter_multi_cluster_keys(shingles, "shingle", workspace)
        .groupBy("doc", "size")
        .count()
    )
    # The overlap of two similar bags is at least the threshold times the size of either bag.
    eligible = workspace.store(
        shared_counts.filter(
            col("count") >= _ROUNDING_TOLERANCE_FACTOR * threshold * col("size")
        )
    )
    return (
        candidates.join(broadcast_if_small(eligible.drop("count")), "doc")
        if eligible.count()
        else None
    )


def _find_edges_by_tile(
    unresolved: DataFrame,
    bags: DataFrame,
    similarity: SimilaritySettings,
    workspace: Workspace,
) -> DataFrame:
    """Hash-partition each bucket into strips and compare each pair of strips as one tile.

    Pairs in which both strips belong to the bucket's largest cluster are skipped.
    """
    load = greatest(lit(1 / similarity.tile_rows), col("size") / _TILE_SHINGLES)
    clusters = unresolved.groupBy("bucket", "class_id").agg(
        F.sum(load).alias("load"), bit_xor(xxhash64("doc")).alias("members")
    )
    buckets = clusters.groupBy("bucket").agg(
        max_by("class_id", struct("load", "class_id")).alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("minor_strips"),
        ceil(F.max("load")).alias("major_strips"),
        bit_xor("members").alias("members"),
    )
    # Deduplicate buckets, since different bands often produce the same set of documents.
    buckets = workspace.store(
        buckets.filter("minor_strips > 0").dropDuplicates(["members"])
    )
    strips = lookup_join(unresolved, buckets, "bucket", "inner").selectExpr(
        "doc",
        "bucket",
        "class_id",
        "class_id != largest AS minor",
        "if(class_id != largest, pmod(xxhash64(doc), minor_strips),"
        " minor_strips + pmod(xxhash64(doc), major_strips)) AS strip",
        "explode(sequence(0, minor_strips + if(class_id != largest, major_strips, 0) - 1))"
        " AS facing",
    )
    tiles = strips.filter("strip != facing").withColumn(
        "tile",
        xxhash64("bucket", least("strip", "facing"), greatest("strip", "facing")),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity.threshold)

    tile_bags = tiles.join(bags, "doc").select("tile", "class_id", "minor", "bag")
    return tile_bags.groupBy("tile").applyInArrow(compare_tile, "a long, b long")


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest connecting the tile's clusters that contain similar documents."""
    bags = tile["bag"].combine_chunks()
    minor_rows = np.flatnonzero(tile["minor"].to_numpy())
    sizes = bags.value_lengths().to_numpy()
    shingles = bags.flatten().to_numpy()
    sort_order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_offsets(shingles[sort_order]))
    rows = np.repeat(np.arange(len(tile)), sizes)[sort_order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = arrays.lengths_to_offsets(doc_freqs)
    overlap = np.zeros((len(minor_rows), len(tile)), np.int32)
    for start in range(0, len(doc_freqs), _TILE_COLUMNS):
        chunk_freqs = doc_freqs[start : start + _TILE_COLUMNS]
        incidence = np.zeros((len(tile), len(chunk_freqs)), np.float32)
        columns = np.repeat(np.arange(len(chunk_freqs)), chunk_freqs)
        incidence[rows[offsets[start] : offsets[start + len(chunk_freqs)]], columns] = 1
        overlap += (incidence[minor_rows] @ incidence.T).astype(np.int32)

    scaled_sizes = _ROUNDING_TOLERANCE_FACTOR * threshold / (1 + threshold) * sizes
    old_ids = tile["class_id"].to_numpy()
    new_ids = old_ids.copy()
    for row, row_overlap in zip(minor_rows, overlap):
        linked_ids = new_ids[row_overlap >= scaled_sizes + scaled_sizes[row]]
        new_ids[np.isin(new_ids, linked_ids[linked_ids != new_ids[row]])] = new_ids[row]
    edges = np.unique(np.column_stack([old_ids, new_ids])[old_ids != new_ids], axis=0)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})
