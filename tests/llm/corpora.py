"""Small synthetic corpora for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def generate_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


# Nulls, empty and very long texts, unusual characters, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "x"),
    (-1, "It's 42°C, İstanbul\x00 we'll see\x1c   日本語 👩‍👩‍👧  \n\n end  "),
    (2**62, "one <|endoftext|>two<|endoftext|><|endoftext|> <|endoftext"),
    (900, generate_text(900, 30_000)),
    (901, "a" * 20_000),
    (902, generate_text(902, 40)),
    (902, generate_text(902, 40)),
    (903, generate_text(903, 40)),
    (903, generate_text(904, 40)),
    (None, generate_text(902, 40)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition `doc_id`/`text` DataFrame. Extra columns test name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    return docs.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


def count_by_columns(df: DataFrame, *columns: str) -> Counter:
    """Count rows per combination of column values, converting lists to tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.select(*columns or df.columns).collect()
    )


def run_sql(statement: str, data_dir: str, table: str) -> pa.Table:
    """Run a DuckDB statement against one Parquet table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(connection.sql(statement))
