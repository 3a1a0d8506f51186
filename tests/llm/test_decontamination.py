"""The benchmark items here are synthetic, and their copies are deliberately corrupted."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm import decontamination
from coachyard.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from coachyard.llm.edit_matching import NormalizedTexts, PatternSet, myers_distances
from coachyard.llm.queries import benchmark_leaks
from coachyard.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, to_tuples


def benchmark(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def reference_edit_distances(pattern, text):
    """Return the last row of the standard DP matrix for substring edit distance."""
    column = list(range(len(pattern) + 1))
    distances = []
    for text_char in text:
        previous, column = column, [0]
        for i, pattern_char in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_char != text_char),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        distances.append(column[-1])
    return distances


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "a" + text[pos]]) + text[pos + 1 :]
    return text


@settings(max_examples=100)
@given(
    st.text("abc", min_size=1, max_size=90) | st.text("ab", min_size=64, max_size=64),
    st.text("abc"),
)
def test_myers_matches_reference_edit_distances(pattern, text):
    masks = [
        sum(1 << i for i, char in enumerate(pattern) if char == text_char)
        for text_char in text
    ]
    assert list(myers_distances(masks, len(pattern))) == reference_edit_distances(
        pattern, text
    )
    if len(pattern) <= 64:
        vectorized = myers_distances(
            np.array(masks, np.uint64)[:, None], np.array([len(pattern)], np.uint64)
        )
        assert [
            int(distance[0]) for distance in vectorized
        ] == reference_edit_distances(pattern, text)


@pytest.mark.parametrize("percent", [0, 1, 10, 25])
def test_candidate_filters_have_no_false_negatives(percent):
    rng = random.Random(percent)
    patterns = [
        "".join(rng.choices("abcé日", k=size)) for size in (20, 33, 70, 130)
    ] + ["ab" * 15]
    texts = [
        "c" * rng.randrange(3)
        + apply_random_edits(
            rng, pattern, rng.randint(0, 3 + len(pattern) * percent // 70)
        )
        + "b" * rng.randrange(3)
        for pattern in patterns * 10
    ]
    expected = []
    for row, text in enumerate(texts):
        for pattern_id, pattern in enumerate(patterns):
            distances = reference_edit_distances(pattern, text)
            if min(distances) <= len(pattern) * percent // 100:
                expected.append(
                    (
                        row,
                        pattern_id,
                        min(distances),
                        distances.index(min(distances)) + 1,
                    )
                )
    assert expected
    assert (
        list(PatternSet(patterns, percent / 100).search(NormalizedTexts.of(texts)))
        == expected
    )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(part_bytes=400)]
)
def test_finds_leaks_despite_case_punctuation_and_typos(spark, search):
    question = "Which river runs through the old town of Ébreuil?"
    passage = generate_prose(8, 30)
    items = benchmark(
        spark,
        [(1, question), (1, question), (2, passage), (3, None), (4, "?!"), (5, "one")],
    )
    rows = [
        (1, "So...  WHICH river, runs\nthrough the old town of ébreuil! Nobody knows."),
        (
            2,
            f"{generate_prose(9, 30_000)} {passage} Which rivr runs thorugh the old town of Ébreuil",
        ),
        (3, "Which river runs through"),
        (4, " the old town of Ébreuil? one"),
    ]
    actual = records(find_leaks(documents(spark, rows), items, search), "doc_id")
    end = rows[0][1].index("!")
    assert actual[0]["leaks"] == [{"item_id": 1, "distance": 0, "end": end, "size": 49}]
    assert [(leak["item_id"], leak["distance"]) for leak in actual[1]["leaks"]] == [
        (1, 3),
        (2, 0),
    ]
    assert actual[2]["leaks"] == []
    assert actual[3]["leaks"] == [{"item_id": 5, "distance": 0, "end": 29, "size": 3}]


def test_short_items_are_matched_exactly(spark):
    items = benchmark(
        spark, [(1, "What is 17 times 23?"), (2, "首都はどこですか"), (3, "Yes")]
    )
    texts = [
        "So, what is 17 times 23? Hm.",
        "What is 17 times 28?",
        "日本の首都はどこですか。",
        "Yes!",
    ]
    docs = documents(spark, list(enumerate(texts)))
    assert to_tuples(drop_contaminated(docs, items).select("doc_id")) == [(1,), (3,)]
    strict_df = drop_contaminated(docs, items, LeakSearchConfig(evidence_bytes=1))
    assert to_tuples(strict_df.select("doc_id")) == [(1,)]


def test_worker_indexes_broadcast_part_once():
    broadcast = mock.Mock(
        value=pa.table({"item_id": [1], "text": [generate_prose(1, 30)]})
    )
    with mock.patch.object(
        decontamination, "PatternSet", wraps=PatternSet
    ) as pattern_set_spy:
        results = [
            decontamination._match_benchmark_items(
                broadcast, LeakSearchConfig(), pa.array([generate_prose(seed, 30)])
            )
            for seed in range(3)
        ]
    assert [len(leaks[0]) for leaks in results] == [
        0,
        1,
        0,
    ] and pattern_set_spy.call_count == 1


def test_uncontaminated_edge_case_rows_are_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    clean_df = drop_contaminated(
        docs, benchmark(spark, [(None, generate_prose(4, 50))])
    )
    assert to_tuples(clean_df.select("doc_id", "text")) == make_edge_case_rows()[:-1]
    assert_conflicting_columns_preserved(clean_df)
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(
        make_edge_case_rows()
    )
    assert drop_contaminated(docs, benchmark(spark, [(1, "no")])).count() == len(
        make_edge_case_rows()
    )
    assert (
        to_tuples(
            find_leaks(
                documents(spark, []), benchmark(spark, [(1, generate_prose(4, 50))])
            )
        )
        == []
    )


def test_benchmark_too_large_to_broadcast_yields_same_leaks(either):
    items = benchmark(
        either, [(item_id, generate_prose(item_id, 50)) for item_id in range(150)]
    )
    contaminated = [
        (100 + n, f"{generate_prose(n, 50)} and {generate_prose(149 - n, 50)}")
        for n in range(20)
    ]
    duplicates = [(200 + n, contaminated[0][1]) for n in range(20)]
    docs = with_conflicting_columns(
        documents(either, make_edge_case_rows() + contaminated + duplicates)
    )
    config = LeakSearchConfig(part_bytes=20_000)
    sc = either.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        leaks_df = find_leaks(docs, items, config)
        clean_df = drop_contaminated(docs, items, config)
        assert to_tuples(find_leaks(documents(either, []), items, config)) == []
    assert max(call.args[0].nbytes for call in broadcast_spy.call_args_list) < 20_000
    assert_same_rows(leaks_df, find_leaks(docs, items))
    assert_same_rows(clean_df, drop_contaminated(docs, items))
    assert leaks_df.where("size(leaks) = 2").count() == 40


def test_sample_documents_are_flagged_iff_they_contain_a_benchmark_item(spark, sample):
    items = [
        text.upper()
        for (text,) in to_tuples(
            read_corpus_table(spark, sample, "benchmark").select("text")
        )
    ]
    docs = to_tuples(
        read_corpus_table(spark, sample, "documents").selectExpr(
            "doc_id", "upper(text)"
        )
    )
    contaminated_ids = {
        id_ for id_, text in docs if any(item in text for item in items)
    }
    assert contaminated_ids
    assert {
        row["doc_id"]
        for row in records(benchmark_leaks(spark, sample))
        if row["contaminated"]
    } == contaminated_ids
