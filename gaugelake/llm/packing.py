"""Pack documents into fixed-length training sequences with minimal padding.

A document is split only if it is longer than a sequence. Full-length chunks get their own sequence.
The rest are hash-partitioned into pools, each a representative sample of the corpus that fits in one
task. Each pool is bin-packed by an island-model genetic algorithm, with one Spark group per island.
Between epochs, a shuffle migrates each island's best packing to the next island in a ring topology.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import binary_array, lengths_to_offsets, pack, ranges, unpack
from gaugelake.llm.bin_genetics import Island
from gaugelake.llm.frames import (
    Columns,
    map_batches,
    map_groups,
    limit_batch_bytes,
    store,
)
from gaugelake.llm.tokens import broadcast_encoder
from gaugelake.operators.skew import broadcast_if_small

SEQUENCE_TOKENS = 2048

_INDIVIDUAL_SCHEMA = "pool long, island int, rank int, n_bins int, keys binary, sizes binary, packing binary"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Even an optimally packed pool wastes half a sequence on average."""

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 12
    seed: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Split documents with `chunk_documents` and assign each chunk a `sequence_id` and `offset`."""
    return assign_sequences(
        chunk_documents(docs, tokenizer_file, eos_id, capacity), capacity, evolution
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split into chunks of `capacity` tokens plus a remainder.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian unsigned 32-bit integers).
    A null or empty text yields only `eos_id`. Rows with null or duplicate ids are processed like any
    other. Other columns are ignored, and empty input produces empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in limit_batch_bytes(batches):
            ids, offsets = get_encoder().encode(batch["text"], eos_id)
            counts = -(-np.diff(offsets) // capacity)
            row_idx = np.repeat(np.arange(len(counts)), counts)
            chunk_idx = ranges(np.zeros_like(counts), counts)
            bounds = np.append(offsets[row_idx] + chunk_idx * capacity, len(ids))
            yield {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": chunk_idx,
                "start": chunk_idx * capacity,
                "length": np.diff(bounds),
                "ids": binary_array(
                    ids.astype("<u4", copy=False).view(np.uint8), bounds * 4
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_sequences(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    evolution: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is between 1 and `capacity`.

    Chunks in a sequence are contiguous, starting at offset 0. Sequence ids are unique but not
    consecutive. The search uses only keys and lengths; other columns pass through.
    """
    payload = pieces.drop("sequence_id", "offset")
    keyed_chunks = store(
        payload.select(
            F.monotonically_increasing_id().alias("key"),
            "length",
            F.struct("*").alias("piece"),
        )
    )
    short_chunks = keyed_chunks.filter(F.col("length") < capacity).select(
        "key", "length"
    )
    n_pools = max(1, math.ceil(short_chunks.count() / evolution.pool_pieces))
    island_chunks = short_chunks.select(
        "*",
        F.pmod(F.xxhash64("key"), F.lit(n_pools)).alias("pool"),
        F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1))).alias("island"),
    )
    populations = map_groups(
        island_chunks,
        ["pool", "island"],
        partial(_initialize_island, capacity, evolution),
        _INDIVIDUAL_SCHEMA,
    )
    for epoch in range(1, evolution.epochs):
        evolve = partial(_evolve_island, capacity, evolution, epoch)
        populations = map_groups(
            _migrate(populations, evolution),
            ["pool", "island"],
            evolve,
            _INDIVIDUAL_SCHEMA,
        )
    elites = populations.filter(F.col("rank") == 0)
    placements = store(
        map_groups(
            elites,
            ["pool"],
            _build_placements,
            "key long, sequence_id long, offset long",
        )
    )
    return keyed_chunks.join(broadcast_if_small(placements), "key", "left").select(
        "piece.*",
        F.coalesce("sequence_id", "key").alias("sequence_id"),
        F.zeroifnull("offset").alias("offset"),
    )


def to_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into one row per `sequence_id`, with `n_tokens`, `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _migrate(populations: DataFrame, evolution: EvolutionConfig) -> DataFrame:
    source = F.col("island")
    targets = F.when(
        F.col("rank") == 0, F.array(source, (source + 1) % evolution.islands)
    ).otherwise(F.array(source))
    return populations.withColumn("island", F.explode(targets))


def _initialize_island(
    capacity: int, evolution: EvolutionConfig, pieces: pa.Table
) -> Columns:
    pieces = pieces.sort_by("key")
    keys = pieces["key"].to_numpy()
    sizes = pieces["length"].to_numpy()
    metadata = pieces.slice(0, 1).to_pylist()[0] | {
        "keys": pack(keys),
        "sizes": pack(sizes),
    }
    island = _build_island(metadata, capacity, evolution, epoch=0)
    return _run_epoch(
        metadata, island, island.first_generation(evolution.population), evolution
    )


def _evolve_island(
    capacity: int, evolution: EvolutionConfig, epoch: int, individuals: pa.Table
) -> Columns:
    # Sort so that task retries produce the same packings regardless of input row order.
    rows = individuals.sort_by("packing").to_pylist()
    island = _build_island(rows[0], capacity, evolution, epoch)
    return _run_epoch(
        rows[0], island, [unpack(row["packing"]) for row in rows], evolution
    )


def _build_island(
    metadata: dict, capacity: int, evolution: EvolutionConfig, epoch: int
) -> Island:
    rng = np.random.default_rng(
        [evolution.seed, metadata["pool"], metadata["island"], epoch]
    )
    return Island(unpack(metadata["sizes"]), capacity, rng)


def _run_epoch(
    metadata: dict,
    island: Island,
    population: list[np.ndarray],
    evolution: EvolutionConfig,
) -> Columns:
    fittest = island.evolve(
        population, evolution.population, evolution.children_per_epoch
    )
    return {
        **{
            name: [metadata[name]] * len(fittest)
            for name in ("pool", "island", "keys", "sizes")
        },
        "rank": np.arange(len(fittest)),
        "n_bins": [packing.max() + 1 for packing in fittest],
        "packing": [pack(packing) for packing in fittest],
    }


def _build_placements(elites: pa.Table) -> Columns:
    """Return chunk placements from a pool's best packing. A sequence's id is its first chunk's key."""
    best = min(elites.to_pylist(), key=lambda row: (row["n_bins"], row["island"]))
    packing = unpack(best["packing"])
    order = np.argsort(packing, kind="stable")
    keys = unpack(best["keys"])[order]
    offsets = lengths_to_offsets(unpack(best["sizes"])[order])[:-1]
    bin_starts = lengths_to_offsets(np.bincount(packing))[packing[order]]
    return {
        "key": keys,
        "sequence_id": keys[bin_starts],
        "offset": offsets - offsets[bin_starts],
    }
