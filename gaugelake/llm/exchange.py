"""Route request packets from document blocks to the shards of a key space, and route responses back.

Each block sends one packet to each shard. With very many shards, packets would shrink to single keys,
so above a threshold routing takes two hops: blocks address shard ranges, and a relay regroups the
requests that many blocks sent to one range into one packet per shard. Responses follow the reverse
path. This limits the packets per group to roughly the square root of the shard count.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.frames import (
    Columns,
    map_cogroups,
    map_groups,
    get_shuffle_partitions,
    store,
)

ANSWERS = "block long, shard long, answer binary"
# Maximum number of shards that blocks address directly, without a relay.
MAX_FAN_OUT = 4096


class Relay(Protocol):
    """Intermediate routing hop, constructed from a group of request packets and the shard count."""

    def packets(self, sender_id: int) -> Columns:
        """Regroup the requests into one packet per shard."""

    def hand_back(self, responses: list[bytes]) -> Columns:
        """Convert the shard responses, given in shard order, to `ANSWERS` rows for the original packets."""


@dataclass(frozen=True)
class ShardResponses:
    """Materialized `ANSWERS` rows for the blocks, and the raw shard output including any extra columns."""

    for_blocks: DataFrame
    of_shards: DataFrame

    def total(self, column: str) -> int:
        """Sum a metric column reported by the shards."""
        return self.of_shards.agg(F.zeroifnull(F.sum(column))).first()[0]


@dataclass(frozen=True)
class Routing:
    """Shard layout in which blocks address `ranges` ranges of `span` shards each."""

    ranges: int
    span: int

    @classmethod
    def over(cls, spark: SparkSession, shards: float) -> "Routing":
        """Create a routing with at least `shards` shards, and no fewer than the shuffle partition count."""
        shards = max(get_shuffle_partitions(spark), math.ceil(shards))
        fan_out = math.ceil(math.sqrt(shards))
        return cls(shards, 1) if shards <= MAX_FAN_OUT else cls(fan_out, fan_out)

    @property
    def shards(self) -> int:
        """Total number of shards."""
        return self.ranges * self.span


def query_shards(
    packets_df: DataFrame,
    routing: Routing,
    handler: Callable[[pa.Table], Columns],
    relay: Callable[[pa.Table, int], Relay],
    schema_ddl: str = ANSWERS,
) -> ShardResponses:
    """Apply `handler` to each shard's packets. Input rows hold their `block` and, as `shard`, their range."""
    if routing.span == 1:
        responses_df = store(map_groups(packets_df, ["shard"], handler, schema_ddl))
        return ShardResponses(responses_df, responses_df)

    def build_relay(group: pa.Table) -> Relay:
        return relay(group.sort_by("block"), routing.shards)

    def regroup_requests(group: pa.Table) -> Columns:
        return build_relay(group).packets(group["relay"][0].as_py())

    def route_responses(group: pa.Table, responses: pa.Table) -> Columns:
        return build_relay(group).hand_back(
            responses.sort_by("shard")["answer"].to_pylist()
        )

    relay_id = F.col("shard") * routing.span + F.pmod(
        F.xxhash64("block"), F.lit(routing.span)
    )
    relay_packets_df = store(packets_df.withColumn("relay", relay_id))
    regrouped_df = map_groups(
        relay_packets_df, ["relay"], regroup_requests, packets_df.schema.toDDL()
    )
    responses_df = store(map_groups(regrouped_df, ["shard"], handler, schema_ddl))
    relay_responses_df = responses_df.select(
        F.col("block").alias("relay"), "shard", "answer"
    )
    return ShardResponses(
        store(
            map_cogroups(
                relay_packets_df,
                relay_responses_df,
                ["relay"],
                route_responses,
                ANSWERS,
            )
        ),
        responses_df,
    )


def assign_shards(keys: np.ndarray, shards: int | np.ndarray) -> np.ndarray:
    """Assign each 64-bit hash to one of `shards` equal-width ranges."""
    return (
        (keys >> np.uint64(32)) * np.asarray(shards, np.uint64) >> np.uint64(32)
    ).astype(np.int64)


def shard_slices(sorted_shards: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the distinct shard IDs and the slice of `sorted_shards` that each occupies."""
    starts = np.flatnonzero(np.diff(sorted_shards, prepend=-1))
    return sorted_shards[starts], list(
        map(slice, starts, [*starts[1:], len(sorted_shards)])
    )
