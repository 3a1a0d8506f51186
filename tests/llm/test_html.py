"""All pages in these tests are synthetic, and some are deliberately malformed."""

from collections import Counter
from html import unescape

import pytest

from coachyard.llm.html_extraction import extract_main_text, vote_on_paths
from coachyard.llm.html_page import Page
from coachyard.llm.queries import page_texts
from coachyard.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import records, to_tuples

BODY = generate_prose(0, 30, 30)


def pages(spark, rows):
    return table(spark, rows, page_id="int64", url="string", html="string")


def extract_single_page_text(html):
    page = Page(html)
    return "" if page.best_path() is None else page.text_at(page.best_path())


def make_obfuscated_page(page_number, article, comments):
    """Build a page whose class names do not indicate where the main content is."""
    return (
        f'<body class="n{page_number}"><div class=q><a href=/a>Home</a> <a href=/b>Shop</a></div>'
        f'<div class="w"><div class="z k-{page_number}"><p>{article}</div>'
        f"<div class=y><p>{comments}</div></div>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&#x41;\n\t c", "a &amp; b éA c"),
        (
            "<article><h1>T</h1><p><b>bo</b>ld<br>next<p>last</article>",
            "T\nbold\nnext\nlast",
        ),
        (
            '<script>var t="</p><p>no";</script><style>p{}</style><!-- <p>no --><P title="a>b">yes',
            "yes",
        ),
        ("<p>1 < 2 and 3 > 2</span></div>", "1 < 2 and 3 > 2"),
        ("<main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></main>", "a\nb\nc\nd"),
        (
            f"<article><p>{BODY}<div class='ad-slot'>Buy</div><form>Mail</form>End",
            f"{BODY}\nEnd",
        ),
        (
            f"<article><p>Short</article><div id=comments><article><p>{BODY}</article></div>",
            "Short",
        ),
        (
            f"<article><header><h1>T</h1></header><section>{BODY}</section><footer>By",
            f"T\n{BODY}",
        ),
        (
            f"<form><div class=has-sidebar><h1>T</h1><p>{BODY}</div></form><aside>More</aside>",
            f"T\n{BODY}",
        ),
        (
            "<div><p>See <a href=x>this</a> too<span hidden>no</span><button>Go</button>"
            "<ul><li><a href=y>Other</a></ul></div>",
            "See this too",
        ),
        (
            "<nav>Menu</nav><div class=cookieNotice>Accept</div><footer>Legal</footer>",
            "",
        ),
        (f'<article class="post category-social"><h2>T</h2><p>{BODY}', f"T\n{BODY}"),
        (
            f'<article class="post social"><p>{BODY}</article><article class="post comment">No',
            BODY,
        ),
        (
            f"<article><p>{BODY}<section id=related-work><h2 id=discussion>A</h2><p>B</section>"
            "<section id=comments><p>No</section><section class=related><p>No</section>",
            f"{BODY}\nA\nB",
        ),
        (
            '<pre>x <span class="hljs-comment"># one</span></pre><span class=ad>No</span>',
            "x # one",
        ),
        (
            "<article><p>A<button><div>No</div></button><video><p>No</video><p>B</article>",
            "A\nB",
        ),
        (
            "<div><p>A<label>No<p>B<span class=share>No</p><p>C<span>D</span>",
            "A\nB\nCD",
        ),
        ("<p>cut <a href='never closed", "cut"),
        ("<p>a&#" + "9" * 5000 + ";", "a�"),
        ("<div>" * 30_000 + "deep" + "<a " * 30_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


def test_host_vote_overrides_page_with_comments_longer_than_article(either):
    rows = [
        (n, f"https://A.test/{n}", make_obfuscated_page(n, BODY, "nice"))
        for n in range(9)
    ]
    misleading_html = make_obfuscated_page(99, "Brief.", BODY)
    rows += [
        (10, "https://a.test/x", misleading_html),
        (11, "https://b.test/x", misleading_html),
        (12, "https://a.test/other", "<section><p>Another template</section>"),
    ]
    actual = dict(
        to_tuples(extract_main_text(pages(either, rows)).select("page_id", "text"))
    )
    assert actual == dict.fromkeys(range(9), BODY) | {
        10: "Brief.",
        11: BODY,
        12: "Another template",
    }
    assert dict(to_tuples(vote_on_paths(pages(either, rows)).drop("layout")))[
        "a.test"
    ] == (
        (0.9, 9, ">div.w>div.k-.z"),
        (0.1, 1, ">div.w>div.y"),
    )


def test_host_vote_distinguishes_article_from_sidebars_with_same_normalized_path(spark):
    layouts = {
        "grid": "<div class=row><div class=col-4><p>{side}</div><div class=col-8><p>{story}</div>",
        "ids": "<div class=box id=left><p>{side}</div><div class=box id=middle><p>{story}</div>",
        "cells": "<table><tr><td>{side}<td>{story}<td>Open daily</table>",
    }
    contents = [(generate_prose(seed, 30, 30), "Weather") for seed in range(5)] + [
        ("Brief.", BODY)
    ]
    rows = [
        (page_id, f"https://{host}.test/", layout.format(story=article, side=sidebar))
        for host, layout in layouts.items()
        for page_id, (article, sidebar) in enumerate(contents)
    ]
    actual = records(extract_main_text(pages(spark, rows)))
    assert len(actual) == len(rows)
    assert [row["text"] for row in actual] == [
        contents[row["page_id"]][0] for row in actual
    ]
    paths = {row["content_path"] for row in actual}
    assert paths == {">div.row>div.col-", ">div.box", ">table>tr>td"}


def test_scores_each_host_template_on_its_own_pages(spark):
    cases = []
    for class_name, num_pages in zip("abcdef", (40, 8, 7, 6, 5, 4), strict=True):
        layout = f"<div class={class_name}><p>{{}}</div><div class=y{class_name}><p>{{}}</div>"
        contents = [(generate_prose(n, 30, 30), "nice") for n in range(num_pages)] + [
            ("Brief.", BODY)
        ]
        cases += [(layout.format(*parts), parts[0]) for parts in contents]
    # The host's most common path is empty on one page and contains only a teaser on others.
    cases.append((f"<div class=a></div><div class=b><p>{BODY}</div>", BODY))
    cases += [
        (f"<div class=a><p>Teaser</div><div class={n}><p>{BODY}</div>", BODY)
        for n in "ggh"
    ]
    pages_df = pages(
        spark, [(n, "https://a.test/", html) for n, (html, _) in enumerate(cases)]
    )
    actual = records(extract_main_text(pages_df), "page_id")
    assert [row["text"] for row in actual] == [text for _, text in cases]

    parsed = [Page(html) for html, _ in cases]
    votes = Counter(page.best_path() for page in parsed)
    page_counts = {
        path: sum(bool(page.text_at(path)) for page in parsed) for path in votes
    }
    expected = [
        (n / page_counts[path], n, path)
        for path, n in votes.items()
        if page_counts[path] > 1
    ]
    (host,) = records(vote_on_paths(pages_df))
    assert [tuple(entry.values()) for entry in host["paths"]] == sorted(
        expected, reverse=True
    )


def test_extracts_all_parts_of_multipart_article(spark):
    numbered = "<div class=part-1><p>{}</div><div class=part-2><p>{}</div>"
    unnumbered = "<div class=part><p>{}</div><div class=part><p>{}</div>"
    cases = [
        *[
            ("numbered", numbered, parts)
            for parts in [(BODY, "End."), ("Start.", BODY)] * 4
        ],
        *[("alike", unnumbered, (BODY, "End."))] * 4,
        *[
            ("serial", numbered, (generate_prose(n, 30, 30), generate_prose(-n, 5)))
            for n in range(1, 6)
        ],
        ("lonely", numbered, (BODY, "End.")),
    ]
    rows = [
        (page_id, f"https://{host}.test/", layout.format(*parts))
        for page_id, (host, layout, parts) in enumerate(cases)
    ]
    actual = records(extract_main_text(pages(spark, rows)), "page_id")
    assert [row["text"] for row in actual] == ["\n".join(parts) for *_, parts in cases]


def test_returns_one_row_per_edge_case_page(spark):
    long_text = generate_prose(1, 100_000)
    rows = [(1, None, None), (2, "x", ""), (None, None, "bare"), (None, None, "bare")]
    rows.append((3, "http://a.test", "<div><p>" + long_text.replace("\n", "<p>")))
    result = extract_main_text(with_conflicting_columns(pages(spark, rows)))
    assert sorted(text for (text,) in to_tuples(result.select("text"))) == sorted(
        ["", "", "bare", "bare", long_text]
    )
    assert_conflicting_columns_preserved(result)
    assert to_tuples(extract_main_text(pages(spark, []))) == []


def test_sample_page_text_matches_article_element(spark, sample):
    text_by_id = dict(to_tuples(page_texts(spark, sample).select("page_id", "text")))
    for page in records(read_corpus_table(spark, sample, "pages")):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(unescape(part.partition(">")[2]).split())
            for part in article.split("<")
        ]
        assert text_by_id[page["page_id"]] == "\n".join(filter(None, blocks))
