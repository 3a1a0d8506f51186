from importlib import resources
from itertools import product

import numpy as np
import pytest

from coachyard.llm.crf import LinearChainCRF
from coachyard.llm.quality import assess_quality, filter_by_quality, train_line_model
from coachyard.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    run_corpus_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, to_tuples

BASE_COUNTS_SQL = (
    resources.files("coachyard.llm") / "sql" / "base_quality_counts.sql"
).read_text()


@pytest.fixture(scope="module")
def model(spark, sample):
    labels = read_corpus_table(spark, sample, "labels").where("doc_id % 2 = 0")
    return train_line_model(read_corpus_table(spark, sample, "documents"), labels)


def generate_menu_text(seed, num_lines):
    return generate_prose(seed, 12 * num_lines, 12).replace(" ", " | ")


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = np.array(list(product((0, 1), repeat=7)))
    scores = paths @ (features @ crf.weights) + crf.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert (
        crf.decode(features, np.array([0, 0, 7])).tolist()
        == paths[scores.argmax()].tolist()
    )
    log_normalizer, marginals, transition_counts = crf.marginals(features[None])
    path_probs = np.exp(scores - log_normalizer)
    assert path_probs.sum() == pytest.approx(1)
    assert marginals[0] == pytest.approx(path_probs @ paths)
    assert transition_counts[0, 1] == pytest.approx(
        path_probs @ (np.diff(paths) == 1).sum(axis=1)
    )


def test_base_counts_match_reference_sql(spark, data_dir, model, tmp_path):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "x\n x\nx\n \n \nx\r\nx",
        "a " * 9,
        "#*$%&|<>!",
    ]
    texts += [
        f"{ngram} {generate_prose(1, num_words)} {ngram}" for num_words in (37, 38)
    ]
    documents(spark, [*enumerate(texts), (None, "x"), (3, "one")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for corpus_dir in (str(tmp_path), str(data_dir / "sf0.001")):
        expected = run_corpus_sql(corpus_dir, BASE_COUNTS_SQL)
        assessed_df = assess_quality(
            read_corpus_table(spark, corpus_dir, "documents"), model
        )
        assert_same_rows(assessed_df.select(*expected.column_names), expected)


def test_held_out_predictions_match_labels(spark, sample, model):
    labels = read_corpus_table(spark, sample, "labels").where("doc_id % 2 = 1")
    assessed_df = assess_quality(
        read_corpus_table(spark, sample, "documents"), model
    ).join(labels, "doc_id")
    predictions = to_tuples(
        assessed_df.where("NOT base_failed").select("quality", "kept")
    )
    assert np.mean([kept for quality, kept in predictions if quality]) >= 0.99
    assert np.mean([kept for quality, kept in predictions if not quality]) <= 0.05


def test_content_line_ratio_determines_whether_document_is_kept(spark, model):
    rows = [
        (
            1,
            f"{generate_menu_text(1, 2)}\n{generate_prose(2, 150)}\n{generate_menu_text(3, 1)}",
        ),
        (2, f"{generate_prose(4, 50)}\n{generate_menu_text(5, 9)}"),
    ]
    first, second = records(assess_quality(documents(spark, rows), model), "doc_id")
    assert (first["content_lines"], first["kept"]) == (
        [False] * 2 + [True] * 6 + [False],
        True,
    )
    assert (second["content_lines"], second["kept"]) == (
        [True] * 2 + [False] * 9,
        False,
    )
    assert not second["base_failed"]


def test_filter_keeps_only_prose_from_edge_case_rows(spark, model):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    filtered_df = filter_by_quality(docs, model)
    assert (
        to_tuples(filtered_df.select("doc_id", "text"))
        == make_edge_case_rows()[len(EDGE_CASE_TEXTS) :]
    )
    assert_conflicting_columns_preserved(filtered_df)
    assert_conflicting_columns_preserved(assess_quality(docs, model), replaced=["kept"])
    assert to_tuples(assess_quality(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (1, 1), (None, 1), (2, None)]])
def test_falls_back_to_base_rules_without_both_label_classes(spark, labels):
    docs = documents(spark, [(1, generate_menu_text(1, 5)), (2, "short")])
    model = train_line_model(
        docs, table(spark, labels, doc_id="int64", quality="int32")
    )
    assert to_tuples(filter_by_quality(docs, model).select("doc_id")) == [(1,)]
