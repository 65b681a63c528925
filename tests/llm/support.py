"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_sample_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "ÄÖÜ İß ǅ K 😀 \x00 数据",
    "  ",
    "one two",
    "one two",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row found words matches score spans digest member first count fingerprint draw block tokens n_tokens language"
    " rank vector shard toxic bytes size new _salt _their_source"
).split()


def words_of(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def random_text(
    seed: int,
    n_words: int,
    vocabulary: Sequence[str] = tuple(f"w{n}" for n in range(400)),
) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0, plus all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_df(spark, enumerate(texts), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def read_sample_rows(scale_factor: str, table_name: str) -> list[dict]:
    return pq.read_table(
        f"{get_sample_data_dir(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def write_corpus(output_dir, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
