"""Helpers for building small corpora in text operator tests. All generated text is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, table

_SYLLABLES = "ba ke li mo nu ra se ti vo zu än ço 漢".split()


def random_words(seed, n_words: int) -> list[str]:
    """Generate random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4))) for _ in range(n_words)
    ]


def random_sentence(seed, n_words: int) -> str:
    return " ".join(random_words(seed, n_words))


def edited(words: list[str], n_edits: int, seed) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random insertions, deletions or substitutions."""
    rng, words = random.Random(seed), list(words)
    for new_word in random_words(f"edit {seed}", n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
    return words


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from a list of texts (IDs start at 0) or an ID-to-text dict."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, "doc_id BIGINT, text STRING", list(rows))


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_texts_by_id(data_dir: str, table_name: str = "documents") -> dict:
    """Read a table's texts into a dict keyed by its first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, table_name: str = "documents"
) -> None:
    """Assert that ``actual_df`` matches DuckDB's result on the columns that ``sql`` returns."""
    connection = duckdb.connect()
    connection.register(table_name, pq.read_table(f"{data_dir}/{table_name}.parquet"))
    expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(actual_df.select(expected.column_names), expected)
