"""Helpers for generating synthetic documents and reading the sample corpus."""

import random
import zlib
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row size label score kept count number position positions slice draw stream group start "
    "part words shingles ids root node target hub"
).split()


def generate_text(num_words: int, seed: object, vocabulary: int = 5_000) -> str:
    """Generate a seeded random sequence of synthetic words."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = generate_text(60_000, "long")

# Nulls in every column, blank and very long texts, duplicate rows, and one id with two texts.
EDGE_CASE_ROWS = [
    (900, None, "a"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c", "b"),
    (903, LONG_TEXT, "a"),
    (904, generate_text(120, "twice"), "b"),
    (904, generate_text(120, "twice"), "b"),
    (905, generate_text(30, "first"), None),
    (905, generate_text(30, "second"), "ü"),
    (None, generate_text(40, "nameless"), "a"),
    (None, None, None),
    (-7, "Größe ÉTÉ 東京 🙂 it's <|endoftext|> nul\x00byte", ""),
    (2**62, "one", "b"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def make_document_rows(texts: Iterable[str | None], source: str = "a") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_sample_rows(sf_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sf_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
