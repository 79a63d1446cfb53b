"""Store a corpus as blocks of documents and compute exact corpus-wide counts for each block.

Operators that need the global frequency of each n-gram in a text cannot broadcast those counts,
and a join would need one row per word. Instead, each block pre-aggregates its keys and sends one
compressed packet to each shard, which owns a key range. The shard sums the packets and responds
to each in its original key order, so responses contain no keys. Even a hot key is sent only once
per block, and block and shard sizes are bounded regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import change_mask, lengths_to_offsets, pack, unpack
from gaugelake.llm.exchange import (
    ANSWERS,
    ShardResponses,
    Routing,
    query_shards,
    assign_shards,
    shard_slices,
)
from gaugelake.llm.frames import (
    Columns,
    map_batches,
    map_cogroups,
    limit_batch_bytes,
    store,
)

# Approximate maximum number of keys per shard.
SHARD_KEYS = 1_500_000

_REQUEST_SCHEMA = "block long, shard long, first long, gaps binary, counts binary"
_COUNTS_SCHEMA = f"{ANSWERS}, n_counted long, n_distinct long, n_shared long"

# A block's distinct, sorted 64-bit hashes, and one row of counts per counter.
KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of `block` and `content`, with the total uncompressed content size."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Persist `docs`, which need a `text` column, so every pass and retry sees the same blocks."""

        def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in limit_batch_bytes(batches):
                yield {"n_bytes": [batch.nbytes], "content": [_compress(batch)]}

        serialized = map_batches(docs, serialize_blocks, "n_bytes long, content binary")
        blocks_df = store(
            serialized.withColumn("block", F.monotonically_increasing_id())
        )
        return cls(
            blocks_df.drop("n_bytes"),
            blocks_df.agg(F.zeroifnull(F.sum("n_bytes"))).first()[0],
        )

    def count(
        self, count_keys: Callable[[pa.RecordBatch], KeyCounts], n_keys: float
    ) -> ShardResponses:
        """Sum the per-block counts from `count_keys`. `n_keys` estimates the total keys across blocks.

        Pass the result to `with_answers` and decode it there with `decode_global_counts`. It also has
        statistics for the first counter: `n_counted` (total occurrences), `n_distinct` (keys that occur)
        and `n_shared` (occurrences of keys that occur more than once).
        """
        routing = Routing.over(self.rows.sparkSession, n_keys / SHARD_KEYS)

        def to_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block_id, content in zip(
                    batch["block"].to_pylist(), batch["content"]
                ):
                    yield _packets(
                        block_id, *count_keys(_decompress(content)), routing.ranges
                    )

        return query_shards(
            map_batches(self.rows, to_requests, _REQUEST_SCHEMA),
            routing,
            _aggregate_counts,
            _KeySums,
            _COUNTS_SCHEMA,
        )

    def with_answers(
        self, responses: list[ShardResponses], func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Call `func` with each block's ID, its rows and its packets from each of the `responses`.

        Packets are ordered by shard.
        """
        n_queries = len(responses)

        def process_block(block: pa.Table, packets: pa.Table) -> Columns:
            packets = packets.sort_by("shard")
            query_ids = packets["question"].to_numpy()
            payloads = (
                packets["answer"].filter(query_ids == i).to_pylist()
                for i in range(n_queries)
            )
            return func(
                block["block"][0].as_py(), _decompress(block["content"][0]), *payloads
            )

        tagged_responses = (
            response.for_blocks.select(
                "block", "shard", "answer", F.lit(query_id).alias("question")
            )
            for query_id, response in enumerate(responses)
        )
        packets = reduce(lambda acc, df: acc.union(df), tagged_responses)
        return map_cogroups(self.rows, packets, ["block"], process_block, schema)


def decode_global_counts(packets: list[bytes], n_counters: int = 1) -> np.ndarray:
    """Decode a block's `Blocks.count` responses into corpus-wide counts, shaped like its local counts."""
    parts = [unpack(packet).reshape(n_counters, -1) for packet in packets]
    return np.hstack(parts) if parts else np.zeros((n_counters, 0), np.int64)


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(content: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()


def _packets(
    block_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> Columns:
    shard_ids, spans = shard_slices(assign_shards(keys, shards))
    return {
        "block": [block_id] * len(shard_ids),
        "shard": shard_ids,
        "first": keys.view(np.int64)[[span.start for span in spans]],
        "gaps": [pack(np.diff(keys[span], prepend=keys[span.start])) for span in spans],
        "counts": [pack(counts[..., span].ravel()) for span in spans],
    }


class _KeySums:
    """Packet counts aggregated by key: the distinct `keys` and their `sums`."""

    def __init__(self, packets: pa.Table, shards: int = 1) -> None:
        keys, counts = [], []
        for first_key, packet in zip(
            packets["first"].to_numpy().view(np.uint64), packets.to_pylist()
        ):
            keys.append(first_key + np.cumsum(unpack(packet["gaps"], np.uint64)))
            counts.append(unpack(packet["counts"]).reshape(-1, len(keys[-1])))
        self._senders = {name: packets[name] for name in ("block", "shard")}
        self._shards = shards
        self._cuts = lengths_to_offsets(list(map(len, keys)))[1:-1]
        keys = np.concatenate(keys)
        self._order = np.argsort(keys)
        group_starts = np.flatnonzero(change_mask(keys := keys[self._order]))
        self._repeats = np.diff(group_starts, append=len(keys))
        self.keys = keys[group_starts]
        self.sums = np.add.reduceat(
            np.hstack(counts).take(self._order, axis=1), group_starts, axis=1
        )

    def packets(self, sender_id: int) -> Columns:
        return _packets(sender_id, self.keys, self.sums, self._shards)

    def hand_back(self, responses: list[bytes]) -> Columns:
        return self.answer_with(decode_global_counts(responses, len(self.sums)))

    def answer_with(self, counts: np.ndarray) -> Columns:
        """Build one response per request packet, containing the `counts` for its keys."""
        scattered = np.empty((len(counts), len(self._order)), np.int64)
        for row, row_counts in zip(scattered, counts):
            row[self._order] = np.repeat(row_counts, self._repeats)
        return self._senders | {
            "answer": [pack(part.ravel()) for part in np.hsplit(scattered, self._cuts)]
        }


def _aggregate_counts(packets: pa.Table) -> Columns:
    key_sums = _KeySums(packets)
    is_first_row = np.arange(packets.num_rows) == 0
    counts = key_sums.sums[0]
    return key_sums.answer_with(key_sums.sums) | {
        "n_counted": is_first_row * counts.sum(),
        "n_distinct": is_first_row * np.count_nonzero(counts),
        "n_shared": is_first_row * counts[counts > 1].sum(),
    }
