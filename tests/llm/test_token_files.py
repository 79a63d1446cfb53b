"""Tests that token files round-trip the tokenizer's output exactly."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugelake.llm import pfor, queries
from gaugelake.llm.token_files import read_tokens, write_tokens
from gaugelake.llm.tokens import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, stored_rows
from tests.support import assert_rows_equal, collect_rows


def encode_token_bytes(
    texts: list[str | None], eos_id: int, path: str | None = None
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(path or queries.tokenizer_file())
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, eos_id], "<u4").tobytes() for ids in encoded]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), max_size=400),
    st.integers(1, 100),
    st.data(),
)
def test_pfor_round_trips_arbitrary_ranges(values, percentile, data):
    reader = pfor.Reader(pfor.encode(np.array(values, np.uint32), percentile))
    start = data.draw(st.integers(0, len(values)))
    end = data.draw(st.integers(start, len(values)))
    assert (
        len(reader) == len(values)
        and reader.read(start, end).tolist() == values[start:end]
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = (
        np.random.default_rng(0)
        .integers(7000, 7008, 3000 * pfor.BLOCK_SIZE)
        .astype(np.uint32)
    )
    values[:: pfor.BLOCK_SIZE] = 49_000
    reader = pfor.Reader(pfor.encode(values))
    assert set(reader.index["width"]) == {3} and set(reader.index["exceptions"]) == {1}
    assert set(reader.index["minimum"]) == {7000}
    assert np.array_equal(reader.read(77, len(values)), values[77:])


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
@pytest.mark.parametrize("memo_bytes", [100, 10**6])
def test_word_cache_preserves_token_ids(name, memo_bytes):
    path = Path(queries.tokenizer_file()).with_name(name)
    encoder = Encoder(path.read_text("utf-8"), memo_bytes)
    word_variants = "Éclair, ÉCLAIR éclair?! ... J\u030c. Straße. ÿ; it's. 5. a.b. µ,"
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_prose(1, 300), None, word_variants],
        [word_variants],
        [generate_prose(1, 400), *EDGE_CASE_TEXTS],
        [None],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
        assert [
            tokens.tobytes() for tokens in np.split(ids, offsets[1:-1])
        ] == encode_token_bytes(texts, 2, str(path))


def test_encoder_matches_tokenizer_on_random_latin1_text():
    rng = random.Random(0)
    characters = [*map(chr, range(256)), *"aAzZ   " * 20]
    texts = ["".join(rng.choices(characters, k=200)) for _ in range(300)]
    ids, _ = Encoder(Path(queries.tokenizer_file()).read_text("utf-8")).encode(
        pa.array(texts), 2
    )
    assert ids.tobytes() == b"".join(encode_token_bytes(texts, 2))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        (-5, "first"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "twice"),
        (50, "twice"),
        (None, "last"),
    ]
    output_dir = str(tmp_path / "to kens[1]")
    manifest_df = write_tokens(
        documents(spark, rows), output_dir, queries.tokenizer_file(), 2, file_tokens=5
    )
    encoded_docs = encode_token_bytes([text for _, text in rows], 2)
    starts = accumulate((len(encoded) // 4 for encoded in encoded_docs), initial=0)
    expected = [
        (row[0], start, len(encoded) // 4, encoded)
        for row, start, encoded in zip(rows, starts, encoded_docs)
    ]
    # Simulate a partial file left behind by a task that failed mid-write.
    Path(output_dir, "tokens-000000-00000-lost.pfor").write_bytes(b"TOKPF")
    assert_rows_equal(read_tokens(spark, output_dir), expected)
    assert manifest_df.count() > 4
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), output_dir, queries.tokenizer_file(), 2)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_tokens(
        documents(spark, []), str(tmp_path), queries.tokenizer_file(), 2
    ).isEmpty()
    assert read_tokens(spark, str(tmp_path)).isEmpty()


def test_token_export_query_matches_tokenizer(spark, data_root):
    rows = sorted(stored_rows(data_root / "sf0.001", "documents", "doc_id", "text"))
    encoded_docs = encode_token_bytes([text for _, text in rows], 2)
    starts = accumulate((len(encoded) // 4 for encoded in encoded_docs), initial=0)
    expected = [
        (row[0], start, len(encoded) // 4, zlib.crc32(encoded))
        for row, start, encoded in zip(rows, starts, encoded_docs)
    ]
    assert (
        sorted(collect_rows(queries.token_export(spark, data_root / "sf0.001")))
        == expected
    )
