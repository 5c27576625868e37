"""Helpers for building small synthetic corpora and reading the sample corpus."""

import os
import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from wattledger.llm.recipe import get_tokenizer_path

_SYLLABLES = "ka lo mi ne su ta re vo pi an el or um is".split()

# Synthetic edge cases: whitespace variants, special tokens, accents, non-Latin scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "Two words",
    "  two   WORDS\n",
    "It's  a\u00a0 b \u3000 c\u2028\nd \x85e\x1c f\x00g",
    "x\n\n<|endoftext|>y  <|startoftext|>. <|ENDOFTEXT|>",
    "ÉCOLE e\u0301cole \u0301x ΟΔΟΣ. İstanbul straße, 12,345.6!? don't;'ll",
    "日本語のテキスト です。 🙂🙂 ok...\r\n\r\nEnd",
    "a" * 20_000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with a few very common words and many rare ones."""
    rng = random.Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3))))
        separator = rng.choices((" ", ", ", ". ", ".\n"), (40, 3, 3, 1))[0]
        parts.append((word.title() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus ``dotted.name``, each with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in (*names, "dotted.name")})


def assert_extra_columns_preserved(rows, *names: str) -> None:
    assert all(row[name] == name for row in rows for name in (*names, "dotted.name"))


def get_reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sample_dir(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sample_sql(sql: str, scale: str = "sf0.01") -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the sample corpus."""
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "labels", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{get_sample_dir(scale)}/{name}.parquet'"
        )
    return connection.execute(sql)


def assert_matches_sample_sql(df: DataFrame, sql: str) -> None:
    result = run_sample_sql(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(df, result.fetchall())
