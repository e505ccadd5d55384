"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ten ru sha vel dor in ap ez ut"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!! ...",
    "Ünïcödé ΟΔΟΣ İstanbul 漢字かな 😀😀 e\u0301 a\u00a0b\u2028c\x00d\x1ce\x85f",
    "line\r\nline\r\nline\n\n\nline",
    "it's we'll they're 'tis ''s ' s 'r 'rx 'l'll I'VE",
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame via Arrow, so that reading it does not require a Python worker."""
    column_names = [field.split()[0] for field in schema.split(",")]
    columns = list(zip(*rows)) or [[] for _ in column_names]
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, columns)))), schema
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by ``doc_id`` with nulls first."""
    rows = sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"]),
    )
    return [
        tuple(row[name] for name in columns) if len(columns) > 1 else row[columns[0]]
        for row in rows
    ]


class TextGenerator:
    """Generate text in a synthetic language with Zipf-distributed word frequencies."""

    def __init__(
        self, seed: int, syllables: str = SYLLABLES, words: int = 3000
    ) -> None:
        self.random = random.Random(seed)
        sampled_words = (
            "".join(self.random.choices(syllables.split(), k=self.random.randint(1, 4)))
            for _ in range(words)
        )
        self.vocabulary = list(dict.fromkeys(sampled_words))
        self._weights = list(
            accumulate(1 / rank for rank in range(1, len(self.vocabulary) + 1))
        )

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, edit_rate: float) -> str:
        """Return a copy of ``text`` with each word replaced with probability ``edit_rate``."""
        return " ".join(
            self.text(1) if self.random.random() < edit_rate else word
            for word in text.split()
        )


def generate_random_strings(
    seed: int, fragments: Sequence[str], count: int, max_fragments: int
) -> list[str]:
    """Generate strings by concatenating randomly sampled fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def generate_unicode_texts(words_per_text: int = 2000) -> list[str]:
    """Generate texts covering the Unicode planes that have letters, each character between a letter and a digit."""
    words = [
        f"a{chr(code_point)}1"
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    return [
        " ".join(words[start : start + words_per_text])
        for start in range(0, len(words), words_per_text)
    ]
