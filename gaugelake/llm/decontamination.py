"""Detect benchmark passages in training documents so a model is not evaluated on its training data.

A word-level FM-index is built for each shard (a few megabytes of documents). Benchmark n-grams are
searched in the index, their occurrences are located, and overlapping matches are merged into spans.
Documents are never shuffled. The benchmark is measured and broadcast in blocks of bounded size; each
block requires one pass over the documents.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import list_array, merge_spans, ranges
from gaugelake.llm.fm_index import FmIndex
from gaugelake.llm.frames import Columns, annotate, with_passthrough_columns, store
from gaugelake.llm.words import NON_ALPHANUMERIC, Words, replace_spans

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BLOCK_BYTES = 8 * 1024 * 1024

# Terminates each document in an indexed shard. Word symbols start at the next value.
_SEPARATOR = 1
_FINDINGS_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long, first_word: long, n_words: long>>, "
    "item_ids array<string>, clean_text string"
)


def find_benchmark_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with the overlap between its `text` and the benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is `window` consecutive words of an item, or the whole item if it is shorter. Added columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `spans`: the merged matches, in code points (`start`, `end`) and words (`first_word`, `n_words`);
    - `item_ids`: the IDs of items with a matching n-gram, as sorted strings;
    - `contaminated`: whether `n_hit` is positive and at least `percent` percent of `n_words`;
    - `clean_text`: the text with the spans removed.

    Null text in either table has no words, and long texts are indexed without truncation. Each
    document row is evaluated independently, including duplicates. Items that share an ID count as
    one; items with a null ID still match but are not listed. An empty benchmark matches nothing.
    Other columns pass through unless an added column has the same name.
    """
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 16
    n_blocks = max(
        1,
        math.ceil(
            items_df.agg(F.zeroifnull(F.sum(item_bytes))).first()[0] / block_bytes
        ),
    )
    annotated_df = docs_df
    for block in range(n_blocks):
        block_items_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        broadcast_items = docs_df.sparkSession.sparkContext.broadcast(
            block_items_df.toArrow()
        )
        make_search = partial(_ShardSearch, broadcast_items, window, extends=block > 0)
        annotated_df = annotate(
            store(annotated_df) if block else annotated_df,
            make_search,
            _FINDINGS_SCHEMA,
        )

    n_hit = F.aggregate("spans.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x)
    return annotated_df.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "clean_text": F.coalesce("clean_text", "text"),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words")),
        }
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop rows that `find_benchmark_spans` flags as contaminated and return the rest unchanged."""

    def keep_uncontaminated(df: DataFrame) -> DataFrame:
        return find_benchmark_spans(df, benchmark_df, **options).filter(
            ~F.col("contaminated")
        )

    return with_passthrough_columns(docs_df, ["text"], keep_uncontaminated)


class _ShardSearch:
    """Searches shards for one block of items. If `extends` is set, merges in matches from earlier blocks."""

    def __init__(self, items: Broadcast, window: int, extends: bool) -> None:
        self._extends = extends
        self._item_ids = items.value["item_id"].combine_chunks()
        words = Words(items.value["text"], NON_ALPHANUMERIC, lower=True)
        self._numbers, self._vocabulary = words.numbered()
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        self._items = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        self._starts = ranges(words.offsets[:-1], ngram_counts)
        self._lengths = np.minimum(words.counts, window)[self._items]

    def __call__(self, shard: pa.RecordBatch) -> Columns:
        words = Words(shard["text"], NON_ALPHANUMERIC, lower=True)
        # Positions include the separators so that spans never cross document boundaries.
        row_starts = words.offsets + np.arange(len(words.offsets))
        starts, ends, item_rows, item_ids = self._occurrences(words, row_starts)
        if self._extends:
            previous_spans = shard["spans"].flatten()
            previous_rows = _parent_indices(shard["spans"])
            previous_starts = (
                row_starts[previous_rows]
                + previous_spans.field("first_word").to_numpy()
            )
            starts = np.append(starts, previous_starts)
            ends = np.append(
                ends, previous_starts + previous_spans.field("n_words").to_numpy()
            )
            item_rows = np.append(item_rows, _parent_indices(shard["item_ids"]))
            item_ids = pa.concat_arrays([item_ids, shard["item_ids"].flatten()])
        spans = _build_spans(words, row_starts, *merge_spans(starts, ends))
        return {
            "n_words": words.counts,
            "spans": spans,
            "item_ids": _group_by_row(item_ids, item_rows, shard.num_rows),
            "clean_text": list(map(_remove_spans, shard["text"], spans.to_pylist())),
        }

    def _occurrences(self, words: Words, row_starts: np.ndarray) -> tuple:
        """Return the start and end positions of all matches, and the matching (row, item ID) pairs."""
        word_ids, vocabulary = words.numbered()
        index = FmIndex(
            np.insert(word_ids + _SEPARATOR + 1, words.offsets[1:], _SEPARATOR)
        )
        symbol_lookup = (
            pc.add(pc.index_in(self._vocabulary, vocabulary), _SEPARATOR + 1)
            .fill_null(0)
            .to_numpy()
        )
        range_starts, range_ends = index.search(
            symbol_lookup[self._numbers], self._starts, self._lengths
        )

        # Duplicate n-grams map to the same index rows, so locate them only once.
        has_match = range_starts < range_ends
        matches = np.column_stack(
            [range_starts, range_ends - range_starts, self._lengths]
        )[has_match]
        unique_matches, inverse = np.unique(matches, axis=0, return_inverse=True)
        range_starts, counts, lengths = unique_matches.T
        starts = index.locate(ranges(range_starts, counts))
        match_ids = np.repeat(np.arange(len(unique_matches)), counts)
        match_rows = _distinct(
            match=match_ids, row=np.searchsorted(row_starts, starts, "right") - 1
        )
        match_items = _distinct(match=inverse.ravel(), item=self._items[has_match])
        pairs = match_rows.join(match_items, "match", use_threads=False)
        pairs = _distinct(row=pairs["row"], item=pairs["item"])
        item_ids = self._item_ids.take(pairs["item"].to_numpy())
        return starts, starts + lengths[match_ids], pairs["row"].to_numpy(), item_ids


def _build_spans(
    words: Words, row_starts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    rows = np.searchsorted(row_starts, starts, "right") - 1
    text_start, start, end = words.code_points_before(
        np.stack(
            [
                words.byte_offsets[rows],
                words.starts[starts - rows],
                words.ends[ends - rows - 1],
            ]
        )
    )
    fields = [
        start - text_start,
        end - text_start,
        starts - row_starts[rows],
        ends - starts,
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "n_words"]
    )
    return _group_by_row(spans, rows, len(words.counts))


def _remove_spans(text: pa.Scalar, spans: list[dict]) -> str | None:
    """Remove `spans` from `text`. Return None if there are no spans, to avoid serializing the text twice."""
    if not spans:
        return None
    return replace_spans(
        text.as_py(), ((span["start"], span["end"], "") for span in spans)
    )


def _group_by_row(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.Array:
    order = np.argsort(rows, kind="stable")
    return list_array(
        values.take(order), np.searchsorted(rows[order], np.arange(n_rows + 1))
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _distinct(**columns) -> pa.Table:
    return pa.table(columns).group_by(list(columns), use_threads=False).aggregate([])
