"""Extract the main text of web pages using container paths selected by per-host voting.

A single page can be misleading, for example when its comments are longer than a short article.
Pages on the same host share a few templates, so voting across them identifies the article
container more reliably.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, inline_outer

from coachyard.llm.html_page import Page, hash_text
from coachyard.llm.tables import text_or_empty, unwrap_row, wrap_row
from coachyard.llm.urls import url_host
from coachyard.llm.workers import iter_slices, ship_package, sliced_udf
from coachyard.operators.joins import lookup
from coachyard.scratch import materialize

_VOTE_ARROW_TYPE = pa.struct(
    {"key": pa.int64(), "path": pa.string(), "text": pa.int64(), "article": pa.int64()}
)
_VOTES_SCHEMA = "array<struct<key: long, path: string, text: long, article: long>>"
# Minimum number of distinct articles a container must appear with to count as boilerplate.
_MIN_ARTICLES = 3


def extract_main_text(
    pages_df: DataFrame, host_paths_df: DataFrame | None = None
) -> DataFrame:
    """Replace each page's ``html`` with the extracted ``text`` and its source ``content_path``.

    ``host_paths_df`` is the output of :func:`vote_on_paths`, computed from ``pages_df`` by default.
    Each page uses its host's path with the highest vote share among those where it has text, or an
    ancestor of that path with a majority share. If the page's own best container is not listed for
    the host, it is used in place of the highest-share path. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined with newlines.

    Pages with null, empty or boilerplate-only ``html`` get empty text. Pages without a host in
    their ``url`` are evaluated independently. Pages are not truncated, each input row produces one
    output row (duplicate pages each vote), and empty input gives empty output.
    """
    ship_package(pages_df.sparkSession)
    host_paths_df = (
        materialize(vote_on_paths(pages_df)) if host_paths_df is None else host_paths_df
    )
    with_host_df = pages_df.select(
        wrap_row().dropFields("html").alias("row"),
        url_host(col("url")).alias("host"),
        text_or_empty("html").cast("binary").alias("html"),
    )
    extracted = arrow_udf(_extract, "text string, path string")(
        "html", "paths", "layout"
    )
    return unwrap_row(
        lookup(with_host_df, host_paths_df.select("host", "paths", "layout"), "host"),
        text=extracted["text"],
        content_path=extracted["path"],
    )


def vote_on_paths(pages_df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return each ``host`` with its voted ``paths``, best first, and its ``layout`` containers.

    Each page votes for its best container. A path's ``share`` is its ``votes`` divided by the
    number of pages with text at that path, so each template is scored on its own pages regardless
    of how many templates there are. Ties are broken by votes and then by path, both descending. A
    path is listed if it occurs in at least two pages and a ``min_support`` fraction of the host's
    pages. Votes are pre-aggregated before each shuffle, so skew towards one host adds no cost.

    A path can match several containers. They are treated as parts of the article unless repeated
    text marks them as boilerplate (``layout``): at most one distinct text for every two articles.
    """
    votes_udf = sliced_udf(pages_df.sparkSession, _compute_batch_votes, _VOTES_SCHEMA)
    counts_df = materialize(
        pages_df.select(
            url_host(col("url")).alias("host"), text_or_empty("html").alias("html")
        )
        .where("host <> ''")
        .select("host", votes_udf(col("html").cast("binary")).alias("ballot"))
        .select("host", inline_outer("ballot"))
        .groupBy("host", "key", "path", "text", "article")
        .agg(count("*").alias("pages"))
    )
    containers_df = counts_df.groupBy("host", "key").agg(
        expr("sum(pages) AS holders"),
        expr("sum(IF(path IS NULL, 0, pages)) AS votes"),
        expr("max(path) AS path"),
        expr("count(DISTINCT text) AS texts"),
        expr("count(article) AS articles"),
    )
    host_totals_df = (
        counts_df.where("path IS NOT NULL")
        .groupBy("host")
        .agg(F.sum("pages").alias("voters"))
    )
    ranking_expr = "IF(votes > 0, struct(votes / holders AS share, votes, path), NULL)"
    layout_expr = f"IF(articles >= greatest({_MIN_ARTICLES}, 2 * texts), key, NULL)"
    return (
        lookup(containers_df, host_totals_df, "host")
        .where(f"holders >= greatest(2, {min_support} * voters)")
        .groupBy("host")
        .agg(
            expr(f"sort_array(collect_list({ranking_expr}), FALSE) AS paths"),
            expr(f"collect_list({layout_expr}) AS layout"),
        )
    )


def _parse_pages(html: pa.Array) -> Iterator[Page]:
    return (Page(page.decode("utf-8-sig", "replace")) for page in html.to_pylist())


def _compute_batch_votes(html: pa.Array) -> pa.Array:
    return pa.array(
        map(_compute_page_votes, _parse_pages(html)), pa.list_(_VOTE_ARROW_TYPE)
    )


def _compute_page_votes(page: Page) -> list[tuple]:
    """Return a record for each path with text, setting ``path`` only for the page's best path.

    If that path matches several containers, add a record with text and article hashes for each.
    """
    if (best_path := page.best_path()) is None:
        return []
    records = [
        (key, best_path if is_best else None, None, None)
        for key, is_best in page.path_keys()
    ]
    if len(parts := page.parts_at(best_path)) > 1:
        article_hash = hash_text("\n".join(parts.values()))
        records += [
            (key, None, hash_text(text), article_hash) for key, text in parts.items()
        ]
    return records


def _extract(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    result_type = pa.struct({"text": pa.string(), "path": pa.string()})
    for html, *host_columns in batches:
        for rows in iter_slices(html, 1 << 20):
            paths, layout = (column[rows].to_pylist() for column in host_columns)
            yield pa.array(
                map(_extract_page_text, _parse_pages(html[rows]), paths, layout),
                result_type,
            )


def _extract_page_text(
    page: Page, paths: list[dict] | None, layout: list[int] | None
) -> tuple[str, str | None]:
    if (best_path := page.best_path()) is None:
        return "", None
    shares = {entry["path"]: entry["share"] for entry in paths or ()}
    content_path = best_path
    if best_path in shares:
        content_path = next(
            path for path in shares if path == best_path or page.text_at(path)
        )
    ancestors = [
        path
        for path, share in shares.items()
        if share > 0.5 and content_path.startswith(f"{path}>")
    ]
    content_path = ancestors[0] if ancestors else content_path
    return (
        page.text_at(content_path, layout or ()) or page.text_at(content_path),
        content_path,
    )
