"""Derive weak line-level labels (article content or boilerplate) from HTML markup."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    collect_set,
    lit,
    size,
    split,
    xxhash64,
    zip_with,
)

from coachyard.llm.html_page import Page
from coachyard.llm.tables import text_or_empty
from coachyard.llm.workers import sliced_udf
from coachyard.operators.joins import lookup
from coachyard.scratch import materialize_bulk

_LABELLED_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "is_content": pa.list_(pa.bool_())}
)


def label_page_lines(
    pages_df: DataFrame, max_pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Return the visible ``text`` of sampled pages, one block per line, with ``is_content`` labels.

    Article lines are content; menus, ads, comments and footers are boilerplate. An article line is
    also labelled as boilerplate if it appears outside the article on two or more pages.

    The sample is the ``max_pages`` non-null ``page_id`` values with the lowest hashes. Pages are
    parsed in full, and a page with null or empty ``html`` has no lines.
    """
    sample_df = (
        pages_df.select("page_id")
        .dropna()
        .orderBy(xxhash64("page_id", lit(seed)), "page_id")
        .limit(max_pages)
    )
    label_udf = sliced_udf(
        pages_df.sparkSession, _label, "text string, is_content array<boolean>"
    )
    parsed_df = materialize_bulk(
        pages_df.join(broadcast(sample_df), "page_id", "left_semi")
        .select(
            "page_id", label_udf(text_or_empty("html").cast("binary")).alias("lines")
        )
        .select("page_id", "lines.*")
        .hint("rebalance")
    )
    lines_df = parsed_df.selectExpr(
        "page_id", "inline(arrays_zip(split(text, '\\n'), is_content))"
    )
    lines_df = lines_df.toDF("page_id", "line", "inside")
    boilerplate_df = (
        lines_df.where("NOT inside")
        .distinct()
        .groupBy("line")
        .count()
        .where("count >= 2")
    )
    mislabelled_df = lookup(
        lines_df.where("inside"), boilerplate_df, "line", "left_semi"
    )
    corrections_df = mislabelled_df.groupBy("page_id").agg(
        collect_set("line").alias("strays")
    )
    is_content = zip_with(
        "is_content",
        F.slice(split("text", "\n"), 1, size("is_content")),
        lambda in_article, line: in_article
        & ~array_contains("strays", line).eqNullSafe(True),
    )
    labelled_df = lookup(parsed_df, corrections_df, "page_id").withColumn(
        "is_content", is_content
    )
    return materialize_bulk(labelled_df.drop("strays"))


def _label(html: pa.Array) -> pa.Array:
    def label_page(page: bytes) -> tuple[str, list[bool]]:
        blocks = Page(page.decode("utf-8-sig", "replace")).labelled_blocks()
        return "\n".join(text for text, _ in blocks), [label for _, label in blocks]

    return pa.array(map(label_page, html.to_pylist()), _LABELLED_ARROW_TYPE)
