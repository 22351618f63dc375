"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk or vik ul f hal gr im st ad",
    "south": "la mi na ro be lla ci o zza ta",
    "east": "zh sh chi ko vy dz ia pr ny uk",
}

# Intermediate column names used by the operators, for testing case-insensitive name collisions.
CONFLICTING_COLUMNS = """key _key result Result_ origin content owner digest rank _rank count label row words range value
    prediction place kind at stack guest weight first""".split()


def words(rng: Random, count: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language].split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_prose(rng: Random, count: int, language: str = "north") -> str:
    """Generate ``count`` random words, with a stop word before about a third of them."""
    return " ".join(
        rng.choice(["", "", "", "", "the ", "of "]) + word
        for word in words(rng, count, language)
    )


def make_documents(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a documents DataFrame, filling missing fields with null."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(
        spark, ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts))
    )


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return (
        df.select("doc_id", col(column).alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def make_edge_case_rows() -> list[dict]:
    """Return rows covering nulls in each column, empty and very long texts, duplicate rows and duplicate IDs."""
    rng = Random(0)
    defaults = {"lang": "north", "source": "web", "n_chars": 1}
    texts = [
        None,
        "",
        " \t\n",
        "123 !?",
        "\x00",
        "É \U0001f3c0",
        "x" * 1_100_000,
        generate_prose(rng, 120_000),
    ]
    rows = [
        {**defaults, "doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(texts)
    ]
    for doc_id, column in enumerate(
        ["doc_id", "doc_id", "lang", "source", "n_chars"], 20
    ):
        rows.append(
            {
                **defaults,
                "doc_id": doc_id,
                "text": generate_prose(rng, 40),
                column: None,
            }
        )
    rows += [{**defaults, "doc_id": 30, "text": generate_prose(rng, 40)}] * 3
    rows += [
        {**defaults, "doc_id": doc_id, "text": generate_prose(rng, 40)}
        for doc_id in (31, 31, -(2**63), 2**63 - 1)
    ]
    return [*rows, {}, {}]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name.upper() if len(name) % 2 else name: lit(name)
        for name in CONFLICTING_COLUMNS
    }
    return df.withColumns(
        {**extra_columns, "a.b c": lit(1), "tags": create_map(lit("k"), lit("v"))}
    )
