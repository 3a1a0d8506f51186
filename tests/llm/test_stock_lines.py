"""Tests for boilerplate detection and the line model trained on pages. All texts are synthetic."""

import random
from functools import partial

import numpy as np
import pytest

from coachyard.llm.line_labels import label_page_lines
from coachyard.llm.quality import assess_quality, filter_by_quality, train_line_model
from coachyard.llm.stock_lines import with_boilerplate_lines
from coachyard.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, records, to_tuples

COOKIE_NOTICE = "Accept our biscuits."


@pytest.fixture(scope="module", params=["sf0.1", "sf0.01"])
def corpus(request, spark, data_dir):
    return partial(read_corpus_table, spark, str(data_dir / request.param))


@pytest.fixture(scope="module")
def page_lines(corpus):
    return label_page_lines(corpus("pages"))


@pytest.fixture(scope="module")
def model(corpus, page_lines):
    labels = corpus("labels").where("doc_id % 2 = 0")
    return train_line_model(corpus("documents"), labels, line_labels=page_lines)


def test_lines_shared_by_three_unrelated_documents_are_boilerplate(either):
    rng = random.Random(1)
    candidates = [generate_prose(100 + n_words, n_words) for n_words in range(1, 25)]
    articles = [
        generate_prose(n, 200).split("\n") + rng.choices(candidates, k=3)
        for n in range(20)
    ]
    for lines in articles:
        rng.shuffle(lines)
    boilerplate = {
        line for line in candidates if sum(line in lines for lines in articles) >= 3
    }
    assert 3 < len(boilerplate) < 20
    near_duplicates = [
        [*generate_prose(50, 400).split("\n"), f"Copy {n}"] for n in range(40)
    ]
    texts = [*articles, *[articles[0]] * 30, *near_duplicates]
    rows = [(n, "\n \n".join(lines)) for n, lines in enumerate(texts)]
    result = with_boilerplate_lines(documents(either, rows)).select(
        "doc_id", "stock_lines"
    )
    assert [row["stock_lines"] for row in records(result, "doc_id")] == [
        [index for index, line in enumerate(lines) if line in boilerplate]
        for lines in texts
    ]


def test_edge_case_rows_have_no_boilerplate_lines(spark):
    result = with_boilerplate_lines(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert (
        to_tuples(result.where("size(stock_lines) = 0").select("doc_id", "text"))
        == make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(result)
    for rows in ([], [(1, None)]):
        assert (
            to_tuples(
                with_boilerplate_lines(documents(spark, rows)).drop("stock_lines")
            )
            == rows
        )


def test_labels_page_lines_from_html_markup(spark):
    def make_page(seed, article_text, footer_text):
        article = f"<article><p>{generate_prose(seed, 25)}<p>{article_text}</article>"
        return f"<nav><a href=/>Home</a></nav>{article}<footer>{footer_text}</footer>"

    html = [
        make_page(1, "", COOKIE_NOTICE),
        make_page(2, "", COOKIE_NOTICE),
        make_page(3, COOKIE_NOTICE, "Ends"),
        make_page(4, "Ends", ""),
    ]
    rows = [*enumerate([*html, None, ""]), (None, html[0])]
    pages = table(spark, rows, page_id="int64", html="string")
    labelled = records(label_page_lines(pages), "page_id")
    assert (
        labelled[2]["text"] == f"Home\n{generate_prose(3, 25)}\n{COOKIE_NOTICE}\nEnds"
    )
    assert [row["is_content"] for row in labelled] == [
        *[[False, True, False]] * 2,
        [False, True, False, False],
        [False, True, True],
        [],
        [],
    ]
    assert label_page_lines(pages, max_pages=2).count() == 2


def test_training_ignores_labels_that_do_not_match_line_count(spark):
    docs = documents(
        spark, [(1, generate_prose(1, 75)), (2, generate_prose(2, 75)), (3, None)]
    )
    labels = table(spark, [], doc_id="int64", quality="int32")
    line_labels = docs.selectExpr(
        "text", "IF(doc_id > 1, array(TRUE, FALSE), NULL) AS is_content"
    )
    assert not train_line_model(docs, labels, line_labels=line_labels).weights.any()


# Only the larger corpus has enough pages to leave some out of the training set.
@pytest.mark.parametrize("corpus", ["sf0.1"], indirect=True)
def test_line_predictions_match_markup_labels_on_held_out_pages(
    corpus, page_lines, model
):
    held_out = label_page_lines(
        corpus("pages").join(page_lines, "page_id", "left_anti")
    )
    assessed = records(assess_quality(held_out, model))
    y_true, y_pred = (
        np.array([label for row in assessed for label in row[column]])
        for column in ("is_content", "content_lines")
    )
    assert y_pred[y_true].mean() >= 0.8 and y_pred[~y_true].mean() <= 0.2


def test_model_predicts_quality_and_flags_boilerplate_on_held_out_documents(
    corpus, model
):
    docs = with_boilerplate_lines(corpus("documents"))
    labels = corpus("labels").where("doc_id % 2 = 1")
    rows = records(
        assess_quality(docs, model).where("NOT base_failed").join(labels, "doc_id")
    )
    boilerplate_predictions = [
        row["content_lines"][index] for row in rows for index in row["stock_lines"]
    ]
    assert np.mean([row["kept"] for row in rows if row["quality"]]) >= 0.99
    assert np.mean([row["kept"] for row in rows if not row["quality"]]) <= 0.05
    assert np.mean(boilerplate_predictions) <= 0.25


def test_quality_filter_keeps_only_prose_from_edge_case_rows(spark, model):
    assert model.weights[-1] < 0
    filtered_df = filter_by_quality(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    expected = documents(spark, make_edge_case_rows()[len(EDGE_CASE_TEXTS) :])
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(expected)
    assert_conflicting_columns_preserved(filtered_df)
    assert to_tuples(assess_quality(documents(spark, []), model)) == []
