"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünïcödé İstanbul ΟΔΟΣ é ́x 漢字 🙂🙂 no break line \x00nul\x1cfield\x85next",
    "it's <|endoftext|> <|ENDOFTEXT|> they'll 12,5 #*$%&|<>",
    "x" * 5000,
    "again " * 3000,
    "line\nline\n\n \n \nline\r\nline",
]
# Column names that operators use internally.
CONFLICTING_COLUMN_NAMES = "block shard key keys count size start spans kept score part length row n_words".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FUNCTION_WORDS = "the of and to in a is that it for".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences that mix function words with random pseudo-words."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for _ in range(num_words):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else random_word
        punctuation = rng.choices(["", ",", "."], [16, 1, 2])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(words)


def split(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, optionally lowercasing ASCII letters."""
    return re.findall(pattern, (text or "").translate(_LOWER) if lower else text or "")


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions to exercise processing across tasks."""
    return make_df(spark, rows, StructType.fromDDL(schema_ddl)).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create single-language documents from (`doc_id`, `text`) rows, with extra columns to catch name collisions."""
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return table(spark, rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), **extra_columns}
    )


def stored_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
