"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Matching is exact, with no false negatives or false positives: `pigeonhole` generates candidates,
which are then verified against the actual words.

1. Count the segment subsets of all shingle sets. Most sets have enough unique subsets that their
   cheapest allocation yields no candidates, so they are filtered out.
2. Deduplicate the remaining sets. Count and index their subsets and one-deletion neighbourhoods, and
   have each set probe its lowest-cost buckets.
3. Assign each bucket a pivot: take its most representative probe, then the most representative set
   that probes a bucket in common with it. Merge buckets with the same pivot, so a group of
   near-duplicates is verified once rather than in every bucket it shares.
4. Compare members with their pivot in tiles of bounded size. In groups that span several tiles,
   compare members not yet connected to the pivot with those at a similar distance from it. A tile
   emits one edge per member rather than every matching pair.
5. Compute connected components from the edges using shuffle joins.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.blocks import Blocks, decode_global_counts
from gaugelake.llm.frames import Columns, map_groups, with_passthrough_columns, store
from gaugelake.llm.pigeonhole import Segments
from gaugelake.llm.shingles import hash_shingle_sets, compute_overlap_matrix
from gaugelake.operators.components import components_by_joins
from gaugelake.operators.skew import (
    broadcast_if_small,
    process_by_group_size,
    find_skewed_keys,
    look_up,
)

# In addition to its shingles, each text in a tile needs one row of the overlap matrix.
_PER_TEXT_OVERHEAD = 512
# Rough estimates; they only affect the number of shards.
_BYTES_PER_SUBSET, _BYTES_PER_SIGNATURE = 10, 2
_LINKS_SCHEMA = (
    "pivot long, doc_id long, size long, is_probe boolean, n_tiles long, "
    "root long, is_settled boolean, ring long"
)

# These tables are narrow and grow to four times their measured size as broadcast hash tables.
_look_up = partial(look_up, max_bytes=8 * 1024 * 1024)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` percent. Each side of a tile holds about `tile_shingles` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 256 * 1024

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError(
                "the similarity must lie above 50 percent, and not above 100"
            )

    def segments(self, batch: pa.RecordBatch) -> Segments:
        """Partition the shingle set of each row into segments."""
        return Segments(
            *hash_shingle_sets(batch["text"], self.shingle_words), self.percent
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its component).

    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated.
    Each id is one graph node, so rows with the same id share a component. A row with a null id matches
    nothing and has a null component. Other columns are ignored, and empty input produces empty output.
    """
    prefiltered = store(
        _prefilter_candidates(
            docs.select(F.col("doc_id").cast("long"), "text"), similarity
        )
    )
    candidates = prefiltered.filter(F.col("digest").isNotNull())
    first_doc = F.min(F.struct("doc_id", "text")).alias("first")
    distinct_sets = store(
        candidates.groupBy("digest").agg(first_doc).select("digest", "first.*")
    )
    canonical_ids = distinct_sets.select("digest", F.col("doc_id").alias("root"))
    exact_edges = _look_up(
        candidates.select("doc_id", "digest"), canonical_ids, ["digest"]
    ).drop("digest")

    texts = distinct_sets.drop("digest")
    links = exact_edges.unionByName(
        _verify_candidates(
            store(_build_candidate_groups(texts, similarity)), texts, similarity
        )
    )
    edges = links.select(
        F.lit(0).alias("part"),
        F.col("doc_id").alias("node"),
        F.col("root").alias("other"),
    )
    components = components_by_joins(
        store(edges.filter(F.col("node") != F.col("other")))
    )
    roots = store(components.select(F.col("node").alias("doc_id"), "root"))
    return _look_up(
        prefiltered.select("doc_id", "n_shingles"), roots, ["doc_id"], "left"
    ).select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group, unchanged. All rows with a null id are kept.

    If several rows share that id, the one with the longest text is kept. Ties are broken by row
    content, so the result is deterministic across task retries.
    """

    def keep_longest_per_id(df: DataFrame) -> DataFrame:
        row = F.struct(*df.columns)
        longest = F.max_by(row, F.struct(F.length("text"), F.to_json(row)))
        return df.groupBy("doc_id").agg(longest.alias("row")).select("row.*")

    def deduplicate(df: DataFrame) -> DataFrame:
        groups = find_near_duplicate_groups(df, similarity)
        ids_to_drop = store(
            groups.filter(F.col("doc_id") != F.col("component_id"))
            .select("doc_id")
            .distinct()
        )
        canonical_docs = df.join(broadcast_if_small(ids_to_drop), "doc_id", "anti")
        non_unique_ids = find_skewed_keys(df, ["doc_id"], task_rows=1)
        return process_by_group_size(
            canonical_docs,
            non_unique_ids,
            lambda unique_df: unique_df,
            keep_longest_per_id,
        )

    return with_passthrough_columns(docs, ["doc_id", "text"], deduplicate)


def _prefilter_candidates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute `n_shingles` for every row, plus `text` and a shingle set `digest` for possible matches."""

    def prefilter_block(_: int, batch: pa.RecordBatch, packets: list[bytes]) -> Columns:
        hashes, offsets = hash_shingle_sets(batch["text"], similarity.shingle_words)
        is_candidate = Segments(hashes, offsets, similarity.percent).may_have_partners(
            decode_global_counts(packets)[0]
        )
        is_candidate &= batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        sets = zip(is_candidate, np.split(hashes, offsets[1:-1]))
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles) if selected else None
                for selected, shingles in sets
            ],
            "text": pc.if_else(is_candidate, batch["text"], None),
        }

    blocks = Blocks.of(docs)
    counts = blocks.count(
        lambda batch: similarity.segments(batch).count_subsets(),
        blocks.n_bytes / _BYTES_PER_SUBSET,
    )
    return blocks.with_answers(
        [counts],
        prefilter_block,
        "doc_id long, n_shingles long, digest binary, text string",
    )


def _build_candidate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group candidates by pivot, returning `pivot`, `doc_id`, `size` and `is_probe`.

    Any two similar sets share a pivot, with at least one of them marked as a probe.
    """

    def build_postings(_: int, batch: pa.RecordBatch, packets: list[bytes]) -> Columns:
        hashes, offsets = hash_shingle_sets(batch["text"], similarity.shingle_words)
        postings, rarity = Segments(hashes, offsets, similarity.percent).allocate(
            decode_global_counts(packets, 2)
        )
        doc_ids = batch["doc_id"].to_numpy()
        # Use the low bits of the id to break ties consistently across buckets.
        rank = (rarity * 2**20).astype(np.int64) << 40 | doc_ids % 2**40
        return {
            "bucket": postings.buckets.view(np.int64),
            "doc_id": doc_ids[postings.sets],
            "size": np.diff(offsets)[postings.sets],
            "rank": rank[postings.sets],
            "is_probe": postings.is_probe,
        }

    blocks = Blocks.of(texts)
    counts = blocks.count(
        lambda batch: similarity.segments(batch).count_neighbourhoods(),
        blocks.n_bytes / _BYTES_PER_SIGNATURE,
    )
    schema = "bucket long, doc_id long, size long, rank long, is_probe boolean"
    postings = store(blocks.with_answers([counts], build_postings, schema))
    probes = postings.filter("is_probe")
    representatives = store(
        _select_representatives(probes.withColumnRenamed("doc_id", "pivot"), "bucket")
    )
    doc_pivots = store(
        _select_representatives(
            _look_up(probes.select("bucket", "doc_id"), representatives, ["bucket"]),
            "doc_id",
        )
    )
    bucket_docs = representatives.select("bucket", F.col("pivot").alias("doc_id"))
    bucket_pivots = store(
        _look_up(bucket_docs, doc_pivots.select("doc_id", "pivot"), ["doc_id"]).drop(
            "doc_id"
        )
    )

    bucket_members = _look_up(postings, bucket_pivots, ["bucket"]).select(
        "pivot", "doc_id", "size", "is_probe"
    )
    # Include each pivot in its own group, even if it appears in none of the group's buckets.
    members = bucket_members.union(
        doc_pivots.select("pivot", "pivot", "size", F.lit(False))
    )
    return members.groupBy("pivot", "doc_id").agg(
        *(F.max(name).alias(name) for name in ("size", "is_probe"))
    )


def _select_representatives(candidates: DataFrame, key: str) -> DataFrame:
    agg_exprs = (
        F.min_by(name, "rank").alias(name) for name in ("pivot", "size", "rank")
    )
    return candidates.groupBy(key).agg(*agg_exprs)


def _verify_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`doc_id`, `root`) connecting each group's similar pairs that include a probe."""
    is_pivot = F.col("doc_id") == F.col("pivot")
    is_probe = F.col("is_probe")
    is_connected = F.col("is_settled")
    first_pass = store(
        _compare_members(
            members.withColumns({"job": F.lit(0), "is_left": is_pivot}),
            texts,
            similarity,
        )
    )
    multi_tile_members = first_pass.filter((F.col("n_tiles") > 1) & ~is_pivot)
    if multi_tile_members.filter(~is_connected).isEmpty():
        return first_pass.select("doc_id", "root")

    def assign_job(
        condition: Column, job_type: int, is_left: bool, ring_offset: int = 0
    ) -> Column:
        job = 2 * (F.col("ring") + ring_offset) + job_type
        return F.when(
            condition, F.struct(job.alias("job"), F.lit(is_left).alias("is_left"))
        )

    # Skip pairs where both members are already connected to the pivot. Jaccard distance satisfies the
    # triangle inequality, so similar members fall in the same or adjacent distance bands (`ring`).
    jobs = [
        assign_job(is_probe & ~is_connected, 0, True),
        assign_job(is_probe & is_connected, 1, True),
    ]
    for offset in (-1, 0, 1):
        jobs += [
            assign_job(F.lit(True), 0, False, offset),
            assign_job(~is_probe & ~is_connected, 1, False, offset),
        ]
    assignments = multi_tile_members.select(
        *members.columns, F.inline(F.array_compact(F.array(*jobs)))
    )
    return first_pass.unionByName(
        _compare_members(assignments, texts, similarity)
    ).select("doc_id", "root")


def _compare_members(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare every `is_left` member with every right-side member of the same `pivot` and `job`."""

    def count_splits(is_on_side: Column) -> Column:
        cost = F.least(
            F.col("size") + _PER_TEXT_OVERHEAD, F.lit(similarity.tile_shingles)
        )
        return F.ceil(F.sum(F.when(is_on_side, cost)) / similarity.tile_shingles)

    def assign_splits(is_on_side: Column, count_col: str) -> Column:
        hashed_split = F.array(F.pmod(F.xxhash64("doc_id"), count_col))
        return F.explode(
            F.when(is_on_side, hashed_split).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    is_left = F.col("is_left")
    grids = assignments.groupBy("pivot", "job").agg(
        count_splits(is_left).alias("rows"), count_splits(~is_left).alias("columns")
    )
    tiles = (
        _look_up(assignments, store(grids.dropna()), ["pivot", "job"])
        .withColumn("row", assign_splits(is_left, "rows"))
        .withColumn("column", assign_splits(~is_left, "columns"))
        .withColumn("n_tiles", F.col("rows") * F.col("columns"))
        .join(texts, "doc_id")
    )
    return map_groups(
        tiles,
        ["pivot", "job", "row", "column"],
        partial(_link_tile, similarity),
        _LINKS_SCHEMA,
    )


def _link_tile(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    """Label each text with the minimum id of its connected component within the tile.

    If the tile contains the pivot, `is_settled` indicates whether the text is connected to it, and
    `ring` is its similarity to the pivot, binned by the maximum Jaccard distance allowed for a match.
    """
    tile = tile.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    overlaps = compute_overlap_matrix(tile["text"], similarity.shingle_words)
    sizes = overlaps.diagonal()
    unions = sizes[:, None] + sizes - overlaps
    adjacency = 100 * overlaps >= similarity.percent * unions
    roots, prev_roots = np.arange(len(sizes)), None
    while not np.array_equal(roots, prev_roots):
        min_neighbours = np.where(adjacency, roots, len(sizes)).min(axis=1)
        roots, prev_roots = min_neighbours[min_neighbours], roots
    doc_ids = tile["doc_id"].to_numpy()
    pivot_idx = np.argmax(doc_ids == tile["pivot"][0].as_py())
    return dict(zip(tile.column_names, tile.columns)) | {
        "root": doc_ids[roots],
        "is_settled": roots == roots[pivot_idx],
        "ring": 100
        * overlaps[pivot_idx]
        // (unions[pivot_idx] * max(1, 100 - similarity.percent)),
    }
