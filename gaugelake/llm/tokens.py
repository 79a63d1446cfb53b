"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from gaugelake.llm.arrays import list_array, lengths_to_offsets
from gaugelake.llm.words import Words

# Per-worker size limit for cached words and their token ids.
MAX_CACHE_BYTES = 48 * 1024 * 1024
_TEXTS_PER_CALL = 512
_EMPTY_ID_LISTS = pa.array([], pa.list_(pa.uint32()))
# Latin letters followed by punctuation other than the apostrophe.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<ending>[!-&(-/:-@]*)$"

# Tokenizer steps that never cross whitespace. The pre-tokenizers discard whitespace and also split
# letters from trailing punctuation.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class _TokenCache:
    """A size-limited cache of token ids by word. It never evicts, since frequent words appear early."""

    def __init__(self, max_bytes: int) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = _EMPTY_ID_LISTS

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of the distinct `words`, passing only cache misses to `encode`."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        is_miss = np.ones(len(words), bool)
        is_miss[word_indices[cache_hits]] = False
        new_words = words.filter(is_miss)
        new_ids = encode(new_words)
        id_lists = pa.concat_arrays([self._ids.take(cache_hits), new_ids])
        if self._words.nbytes + self._ids.nbytes < self._max_bytes:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return id_lists.take(
            np.argsort(
                np.concatenate([word_indices[cache_hits], np.flatnonzero(is_miss)])
            )
        )


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding. Null is treated as empty text.

    If the tokenizer handles words independently, each word is encoded once and its ids are cached. They
    are also reused for variants with trailing punctuation and, if case is ignored, different casing.
    """

    def __init__(self, definition: str, cache_bytes: int = MAX_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._is_wordwise = _is_wordwise(config)
        self._ignores_case = {"type": "Lowercase"} in _get_stage_steps(
            config["normalizer"], "normalizers"
        )
        self._for_pieces = (
            _for_pieces(self._tokenizer, config) if self._is_wordwise else None
        )
        self._words = _TokenCache(cache_bytes // 2)
        self._stems = _TokenCache(cache_bytes // 2)

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` after each text, and the per-text offsets."""
        if self._is_wordwise:
            words = Words(texts)
            word_indices, distinct_words = words.numbered()
            id_lists = self._words.recall(distinct_words, self._encode_by_stem).take(
                word_indices
            )
            offsets = id_lists.offsets.to_numpy()[words.offsets]
        else:
            id_lists = _encode_texts(self._tokenizer, texts.fill_null(""))
            offsets = id_lists.offsets.to_numpy()
        return np.insert(
            id_lists.values.to_numpy(), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))

    def _encode_by_stem(self, words: pa.Array) -> pa.Array:
        """Encode words, skipping the normalizer and splitter for the stems and endings of plain words."""
        stems, endings = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        needs_fallback = stems.is_null().to_numpy(zero_copy_only=False)
        pieces = pa.concat_arrays(
            [pc.utf8_lower(stems) if self._ignores_case else stems, endings]
        )
        encoded = pieces.fill_null("").dictionary_encode()
        piece_ids = self._stems.recall(
            encoded.dictionary, partial(_encode_texts, self._for_pieces)
        )
        fallback_ids = _encode_texts(self._tokenizer, words.filter(needs_fallback))

        index_pairs = encoded.indices.to_numpy().reshape(2, -1).T.copy()
        index_pairs[needs_fallback, 0] = len(piece_ids) + np.arange(len(fallback_ids))
        id_lists = pa.concat_arrays([piece_ids, fallback_ids]).take(index_pairs.ravel())
        return list_array(id_lists.values, id_lists.offsets.to_numpy()[::2])


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | os.PathLike
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the worker's encoder. Only the driver needs the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers keep broadcast values between tasks, so the encoder and its token cache are reused.
        state = broadcast.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    chunks = [_EMPTY_ID_LISTS]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = (
            texts[start : start + _TEXTS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        flat_ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        chunks.append(
            list_array(flat_ids, lengths_to_offsets(list(map(len, id_lists))))
        )
    return pa.concat_arrays(chunks)


def _for_pieces(tokenizer: Tokenizer, definition: dict) -> Tokenizer:
    """Build a tokenizer from the steps of a wordwise tokenizer that follow its splitter."""
    piece_tokenizer = Tokenizer(tokenizer.model)
    piece_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.ByteLevel(
                **{name: value for name, value in step.items() if name != "type"}
            )
            for step in _get_stage_steps(definition["pre_tokenizer"], "pretokenizers")[
                1:
            ]
        ]
    )
    return piece_tokenizer


def _is_wordwise(definition: dict) -> bool:
    normalizers = _get_stage_steps(definition["normalizer"], "normalizers")
    splitter, *remaining_steps = _get_stage_steps(
        definition["pre_tokenizer"], "pretokenizers"
    ) or [None]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and splitter in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token.split() == [token] and not re.match(_PLAIN_WORD_PATTERN, token)
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []
