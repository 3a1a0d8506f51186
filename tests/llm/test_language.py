"""Test lattice sums against brute force, and language identification on held-out documents."""

import base64
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm.language import identify_languages, train_language_model
from coachyard.llm.piece_lattice import Lattice, Vocabulary, piece_index
from coachyard.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import records, to_tuples

WORDS = [b"ab", b"abc", b"bca", b"aa", b"aaa", b" a", b" ab", b"cab", "é".encode()]
SMALL_VOCABULARY = Vocabulary(
    b"\n".join(base64.b64encode(word) + b" 0" for word in WORDS)
)
PIECES = SMALL_VOCABULARY.pieces()


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def likelihood_and_counts(text, probabilities):
    segmentations = [
        (np.prod(probabilities[ids]), ids)
        for ids in enumerate_segmentations(text.encode())
    ]
    total = sum(prob for prob, _ in segmentations)
    counts = sum(
        prob * np.bincount(ids, minlength=len(PIECES)) for prob, ids in segmentations
    )
    return total, counts / total


def make_labelled_docs_df(spark, rows):
    return table(spark, rows, doc_id="int64", text="string", lang="string")


@settings(max_examples=60)
@given(st.lists(st.text("aaabbc é", min_size=1, max_size=9), min_size=1, max_size=5))
def test_forward_backward_matches_brute_force(texts):
    index = piece_index(SMALL_VOCABULARY)
    models = np.random.default_rng(0).dirichlet([1] * len(PIECES), 2)
    reference = [
        [likelihood_and_counts(text, model) for text in texts] for model in models
    ]
    expected = np.log(
        [[total for total, _ in model_results] for model_results in reference]
    )
    assert Lattice(index, pa.array(texts)).log_likelihoods(
        np.log(models)
    ) == pytest.approx(expected)

    distinct, codes, offsets = index.segments(pa.array(texts))
    lattice = Lattice(index, distinct)
    by_segment = lattice.log_likelihoods(np.log(models))[:, codes]
    assert np.add.reduceat(by_segment, offsets[:-1], axis=1) == pytest.approx(expected)
    actual_counts = lattice.expected_counts(np.log(models[0]), np.bincount(codes))
    assert actual_counts == pytest.approx(sum(counts for _, counts in reference[0]))


def test_long_single_segment_text_does_not_underflow():
    log_probs = np.full((1, len(PIECES)), -30.0)
    (total,) = Lattice(
        piece_index(SMALL_VOCABULARY), pa.array(["a" * 6000])
    ).log_likelihoods(log_probs)[0]
    assert total == pytest.approx(-30 * 2000, abs=0.01)


def test_training_and_scores_match_reference_expectation_maximisation(spark):
    train_rows = [
        ("abc ab", "x"),
        ("abc ab", "x"),
        ("cab abca", "x"),
        ("aaaa é", "y"),
        ("é aab", "y"),
    ]
    ignored_rows = [("aaaaaaa", None), (None, "x"), ("", "y"), ("12 34", "z")]
    docs = make_labelled_docs_df(
        spark, [(n, *row) for n, row in enumerate(train_rows + ignored_rows)]
    )
    expected = {lang: np.full(len(PIECES), 1 / len(PIECES)) for lang in "xy"}
    for lang in "xyxy":
        counts = sum(
            likelihood_and_counts(f" {t}", expected[lang])[1]
            for t, label in train_rows
            if label == lang
        )
        expected[lang] = 0.5 * counts / counts.sum() + 0.5 / len(PIECES)
    model = train_language_model(docs, SMALL_VOCABULARY, smoothing=0.5)
    assert model.languages == ("x", "y")
    assert np.exp(model.log_probabilities) == pytest.approx(
        np.stack(list(expected.values())), rel=0.01
    )

    test_df = with_conflicting_columns(
        make_labelled_docs_df(
            spark, [(1, t, "y") for t in ("ab", "aaé", "q", "cab aa")]
        )
    )
    predictions_df = identify_languages(test_df, model)
    assert_conflicting_columns_preserved(predictions_df, replaced=["score"])
    for text, lang, score in to_tuples(
        predictions_df.select("text", "lang_pred", "score")
    ):
        joint = {
            label: prior * likelihood_and_counts(f" {text}", expected[label])[0]
            for label, prior in (("x", 3), ("y", 2))
        }
        assert lang == max(joint, key=joint.get)
        assert score == pytest.approx(joint[lang] / sum(joint.values()), abs=0.01)


def test_classifies_held_out_documents_and_handles_edge_case_texts(
    spark, sample, tmp_path
):
    rows = to_tuples(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text", "lang"])
    )
    held_out = {
        doc_id for doc_id, _, _ in rows if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (doc_id, text, "leak" if doc_id in held_out else lang)
        for doc_id, text, lang in rows
    ]
    edge_cases = [
        (-1 - n, text, None) for n, text in enumerate([*EDGE_CASE_TEXTS, "42 — 7 %"])
    ]
    make_labelled_docs_df(
        spark, masked_rows + edge_cases + edge_cases[-2:]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    result = records(document_languages(spark, str(tmp_path)))
    assert Counter(row["doc_id"] for row in result) == Counter(
        row[0] for row in rows + edge_cases + edge_cases[-2:]
    )
    predictions = {row["doc_id"]: row for row in result}
    assert {
        doc_id for doc_id, _, _ in rows if predictions[doc_id]["held_out"]
    } == held_out
    is_correct = [
        predictions[doc_id]["lang_pred"] == lang
        for doc_id, _, lang in rows
        if doc_id in held_out
    ]
    assert np.mean(is_correct) > 0.97
    assert all(0 <= row["score"] <= 1 and row["lang_pred"] != "leak" for row in result)
    for doc_id, text, _ in edge_cases:
        assert (predictions[doc_id]["lang_pred"] == "und") != any(
            map(str.isalpha, text or "")
        )


def test_language_is_undetermined_without_training_labels(spark):
    model = train_language_model(make_labelled_docs_df(spark, []), SMALL_VOCABULARY)
    assert identify_languages(make_labelled_docs_df(spark, []), model).isEmpty()
    predictions_df = identify_languages(
        make_labelled_docs_df(spark, [(1, "abc", None)]), model
    )
    assert to_tuples(predictions_df.select("lang_pred", "score")) == [("und", 0)]
