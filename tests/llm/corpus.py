"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "a" * 3000,
    "ab " * 900,
    "naïve é ǅ İstanbul ΟΔΟΣ straße ﬁn ＡＢＣ ²½ ٣ 42",
    "日本語のテキストには空白がありません。" * 40,
    "🙂👩‍👩‍👧 \x00\x1c\x7f no break next\u0085line ﻿�",
    "It's IT'S we'll !'s o'er x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|> </w>",
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row block doc digest ticket cell to draw host paths group node label kept cut a.b"
    " alignment n_links number key code coded guess score"
).split()


def generate_prose(seed: int, num_words: int, words_per_line: int = 25) -> str:
    """Generate sentences of synthetic words; different seeds share no long passage."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pé ra si tö vu we xa yo zu bri cho dan fel gus".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = [
        words[start : start + words_per_line]
        for start in range(0, num_words, words_per_line)
    ]
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def table(spark: SparkSession, rows: Iterable[tuple], **columns: str) -> DataFrame:
    """Create a DataFrame in up to three partitions; ``columns`` maps names to Arrow type aliases."""
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in columns.items()}
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string")


def make_edge_case_rows() -> list[Row]:
    """Return rows with unusual and long texts, a duplicate row, a duplicate id and a null id."""
    rows: list[Row] = [
        (10 * index - 30, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (2**40, generate_prose(1, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (7, generate_prose(2, 50)),
        (7, generate_prose(3, 40_000)),
        (None, generate_prose(4, 50)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    sentinel_columns = [lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return df.drop(*CONFLICTING_COLUMNS).select("*", *sentinel_columns)


def assert_conflicting_columns_preserved(
    df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    result = df.toArrow()
    assert len(set(result.column_names)) == len(result.column_names)
    for name in set(CONFLICTING_COLUMNS) - set(replaced):
        assert set(result[name].to_pylist()) == {f"own {name}"}


def run_corpus_sql(corpus_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "conversations"):
            path = Path(corpus_dir) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()
