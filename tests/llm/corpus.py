"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "count",
    "size",
    "start",
    "label",
    "kept",
    "spans",
    "key",
    "words",
    "_range",
    "odd.name",
]

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


def prose(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiéß", k=rng.randint(3, 9))) for _ in range(n_words)
    )


def replace_word(text: str, place: int, word: str) -> str:
    words = text.split(" ")
    return " ".join([*words[:place], word, *words[place + 1 :]])


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def numbered(
    texts: Iterable[str | None], first_id: int = 0, **columns: str
) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, **columns}
        for doc_id, text in enumerate(texts, first_id)
    ]


def make_edge_case_rows() -> list[dict]:
    """Return rows covering nulls, blank and very long texts, unusual characters and IDs, and duplicate rows and IDs."""
    unusual_text = "Ünï\u00a0code\tand\r\nbreaks \x00 \x1c 😀😀 é I'll  <|endoftext|> 12345 ΟΔΟΣ 中文\n\n"
    return [
        *numbered(
            [
                None,
                "",
                " \t\n ",
                "one",
                unusual_text,
                prose(30_000, "long"),
                "x" * 70_000,
            ],
            9_000,
        ),
        {"doc_id": None, "text": prose(60, "no id"), "lang": "en"},
        {"doc_id": -(2**63), "text": prose(60, "lowest"), "source": "web"},
        *[
            {
                "doc_id": 9_100,
                "text": prose(60, "repeated"),
                "lang": "en",
                "source": "web",
            }
        ]
        * 3,
        *({"doc_id": 9_200, "text": prose(60, ("shared id", n))} for n in range(2)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Mapping], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS`` populated. Other missing columns default to null."""
    table = pa.Table.from_pylist(
        [dict.fromkeys(CONFLICTING_COLUMNS, "mine") | dict(row) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def write_corpus(spark: SparkSession, data_dir: Path, rows: Iterable[Mapping]) -> str:
    """Write the rows as the ``documents`` table under ``data_dir`` and return the directory path."""
    documents(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def sort_by_doc_id(rows: Iterable[Mapping]) -> list[Mapping]:
    return sorted(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"]))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted so the order is independent of the query plan."""
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
