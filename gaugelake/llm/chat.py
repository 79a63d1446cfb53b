"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs every request stores a snapshot of the conversation per reply, each containing
all turns so far. Each turn is assigned a rolling hash of the conversation up to that turn. A
conversation whose final hash matches a proper prefix of another is removed with an anti-join.

Only built-in functions are used. Hashes are 128 bits wide. Turns are split into parts of consecutive
turn numbers so that no task has to hold an entire oversized conversation. Deduplication uses only
the turn digests, so the text is shuffled once and never written to intermediate storage.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.llm.frames import store

PART_TURNS = 4096
UNKNOWN_ROLE = "unknown"

_LANES = ("hash_a", "hash_b")
_LAST_PART = 2**63 - 1
_OPENING_CHARS = 4


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `after_role`, text, `closing`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render conversations, dropping prefixes of longer ones and keeping the lowest ID among duplicates.

    `turns_df` has `conv_id`, `turn`, `role` and `text`. Conversations are compared by role and text
    in `turn` order, regardless of the actual turn numbers. The result has `conv_id`, `part`,
    `n_turns`, `n_copies` (of the whole conversation), `text` and `loss_spans`: the code point offsets
    (`start`, `end`) of the trained role's texts, including the closing marker. Each conversation is
    a single row (part 0) unless its turn numbers cross a multiple of `part_turns`, in which case it
    is split into consecutive parts.

    Rows with a null `conv_id` are dropped. Null text is treated as empty, a null role as "unknown",
    and turns with a null number go in a separate final part. Duplicate rows count once. Distinct rows
    with the same turn number are ordered by role, text prefix, and then the hash of the full text.
    Other columns are ignored. Empty input produces empty output.
    """
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    deduplicated_df = store(
        _deduplicate_by_prefix(
            _group_turns_into_parts(turns_df, _turn_digest(turn), part_turns)
        )
    )
    with_digests = F.transform(
        "turns", lambda turn: _turn_digest(turn).withField("text", turn["text"])
    )
    parts_df = _group_turns_into_parts(turns_df, turn, part_turns).join(
        deduplicated_df, ["conv_id", "block"]
    )
    return parts_df.withColumn("turns", F.sort_array(with_digests)).select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        _render_turns(template).alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _deduplicate_by_prefix(digests_df: DataFrame) -> DataFrame:
    """Return `conv_id`, `block`, `part` and `n_copies` for each part that remains after deduplication."""
    parts_df = store(digests_df.withColumn("turns", F.sort_array("turns")))
    conversation_window = Window.partitionBy("conv_id")
    ordered_window = conversation_window.orderBy("block")
    offsets_df = parts_df.select(
        "conv_id",
        "block",
        (F.row_number().over(ordered_window) - 1).alias("part"),
        (F.sum("n_turns").over(ordered_window) - F.col("n_turns")).alias(
            "turns_before"
        ),
        F.sum("n_turns").over(conversation_window).alias("all_turns"),
    )
    parts_with_offsets_df = parts_df.join(offsets_df, ["conv_id", "block"])
    prefixes_df = store(_prefix_hashes(parts_with_offsets_df))

    is_last_turn = F.col("depth") == F.col("all_turns")
    distinct_conversations_df = (
        prefixes_df.filter(is_last_turn)
        .groupBy("depth", *_LANES)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    )
    proper_prefixes_df = (
        prefixes_df.filter(~is_last_turn).select("depth", *_LANES).distinct()
    )
    maximal_df = distinct_conversations_df.join(
        proper_prefixes_df, ["depth", *_LANES], "anti"
    )
    return offsets_df.join(maximal_df, "conv_id").select(
        "conv_id", "block", "part", "n_copies"
    )


def _turn_digest(turn: Column) -> Column:
    """Build a compact digest that identifies a turn and sorts in conversation order."""
    return F.struct(
        turn["turn"].alias("turn"),
        turn["role"].alias("role"),
        F.substring(turn["text"], 1, _OPENING_CHARS).alias("opening"),
        *(
            F.xxhash64(F.lit(hash_col), turn["role"], turn["text"]).alias(hash_col)
            for hash_col in _LANES
        ),
    )


def _group_turns_into_parts(
    turns_df: DataFrame, turn: Column, part_turns: int
) -> DataFrame:
    """Collect the distinct `turn` values, unordered, per conversation and `block` of turn numbers."""
    block = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(_LAST_PART))
    return (
        turns_df.filter(F.col("conv_id").isNotNull())
        .select("conv_id", block.alias("block"), turn.alias("turn"))
        .groupBy("conv_id", "block")
        .agg(F.collect_set("turn").alias("turns"))
        .withColumn("n_turns", F.size("turns").cast("long"))
    )


def _prefix_hashes(parts_df: DataFrame) -> DataFrame:
    """Return each turn's `depth` and the cumulative XOR of the turn hashes up to and including it."""
    turns_df = parts_df.select("*", F.posexplode("turns").alias("place", "turn"))
    depth = F.col("turns_before") + F.col("place") + 1
    turn_hashes_df = turns_df.select(
        "conv_id",
        "block",
        "all_turns",
        depth.alias("depth"),
        *(F.xxhash64(depth, f"turn.{hash_col}").alias(hash_col) for hash_col in _LANES),
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_hashes_df = turn_hashes_df.groupBy("conv_id", "block").agg(
        *(
            F.bit_xor(F.bit_xor(hash_col))
            .over(preceding_window)
            .alias(f"earlier_{hash_col}")
            for hash_col in _LANES
        )
    )
    running_window = Window.partitionBy("conv_id", "block").orderBy("depth")
    return turn_hashes_df.join(preceding_hashes_df, ["conv_id", "block"]).select(
        "conv_id",
        "depth",
        "all_turns",
        *(
            F.bit_xor(hash_col)
            .over(running_window)
            .bitwiseXOR(F.zeroifnull(f"earlier_{hash_col}"))
            .alias(hash_col)
            for hash_col in _LANES
        ),
    )


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.after_role))


def _render_turns(template: ChatTemplate) -> Column:
    closing = F.lit(template.closing)
    return F.array_join(
        F.transform(
            "turns",
            lambda turn: F.concat(
                _render_header(turn, template), turn["text"], closing
            ),
        ),
        "",
    )


def _loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.closing)
        appended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<end:long, spans:array<struct<start:long, end:long>>>"
    )
    return F.aggregate("turns", initial_state, accumulate_spans)["spans"]
