import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from coachyard.llm.queries import repeated_passages
from coachyard.llm.repeats import (
    RepeatSearchConfig,
    mark_repeats,
    remove_repeats,
    find_repeat_groups,
)
from coachyard.llm.suffix_array import PADDING, find_maximal_repeats
from coachyard.llm.tables import MAX_DOC_ID, read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import records, to_tuples

MULTI_BLOCK_SEARCH = RepeatSearchConfig(block_bytes=30_000, crowded_key=3)
INDIRECT_BLOCK_SEARCH = RepeatSearchConfig(
    block_bytes=30_000, crowded_key=3, max_direct_blocks=1
)


def brute_force_repeats(rows, min_bytes):
    """Return each row's ID, removed spans and kept bytes by indexing every byte window."""
    texts = [
        (id_, MAX_DOC_ID if id_ is None else id_, (text or "").encode())
        for id_, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(texts, key=lambda text: text[1]):
        for offset in range(len(data) - min_bytes + 1):
            first_seen.setdefault(data[offset : offset + min_bytes], sort_key)
    results = Counter()
    for id_, sort_key, data in texts:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if first_seen[data[offset : offset + min_bytes]] < sort_key:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        kept_bytes = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        results[id_, spans, kept_bytes] += 1
    return results


def brute_force_repeat_groups(rows, min_bytes):
    """Extend each shared window byte by byte and return its length, lowest ID and occurrences."""
    texts = [(text or "").encode() for _, text in rows]
    windows = defaultdict(list)
    for row, data in enumerate(texts):
        for offset in range(len(data) - min_bytes + 1):
            windows[data[offset : offset + min_bytes]].append((row, offset))

    def bytes_match(occurrences, shift):
        in_bounds = all(
            0 <= offset + shift < len(texts[row]) for row, offset in occurrences
        )
        return (
            in_bounds
            and len({texts[row][offset + shift] for row, offset in occurrences}) == 1
        )

    # Skip windows whose occurrences are another's shifted by one byte: both give the same repeat.
    repeats = set()
    groups = set(map(tuple, windows.values()))
    for occurrences in groups - {
        tuple((row, offset + 1) for row, offset in group) for group in groups
    }:
        if len(ids := {rows[row][0] for row, _ in occurrences}) > 1:
            start, end = 0, min_bytes
            while bytes_match(occurrences, start - 1):
                start -= 1
            while bytes_match(occurrences, end):
                end += 1
            repeat_starts = tuple((row, offset + start) for row, offset in occurrences)
            repeats.add((end - start, min(ids - {None}), repeat_starts))
    return Counter(
        frozenset(
            Counter(
                (length, first_id, rows[row][0], offset) for row, offset in occurrences
            ).items()
        )
        for length, first_id, occurrences in repeats
    )


def collect_repeat_groups(docs, search):
    groups = defaultdict(Counter)
    for group_id, *occurrence in to_tuples(find_repeat_groups(docs, search)):
        groups[group_id][tuple(occurrence)] += 1
    return Counter(frozenset(occurrences.items()) for occurrences in groups.values())


def collect_marked_repeats(docs, search):
    return Counter(
        (
            row["doc_id"],
            tuple((span["start"], span["end"]) for span in row["removed"]),
            row["kept_bytes"],
        )
        for row in records(mark_repeats(docs, search))
    )


def make_overlapping_repeat_rows():
    """Build rows from random slices of a few passages to cover the ways repeats can overlap."""
    rng = random.Random(0)
    passages = [generate_prose(seed, 40) for seed in range(3)] + [
        "a" * 200,
        "abc" * 70,
        "é日" * 60,
    ]

    def random_slice():
        passage = rng.choice(passages)
        start = rng.randrange(100)
        return passage[start : start + rng.choice([9, 49, 50, 51, 120])] + rng.choice(
            ["", "#", "?!"]
        )

    rows = [
        (rng.randrange(1000), "".join(random_slice() for _ in range(rng.randrange(5))))
        for _ in range(150)
    ]
    return (
        rows
        + make_edge_case_rows()
        + [(None, rows[5][1]), (2**41, generate_prose(3, 40_000))]
    )


@settings(max_examples=150)
@given(
    st.dictionaries(
        st.text("ab", min_size=3, max_size=9), st.booleans(), min_size=1, max_size=6
    )
)
def test_interval_tree_finds_exactly_the_maximal_repeats(strings):
    occurrences = defaultdict(list)
    for row, (string, is_duplicated) in enumerate(strings.items()):
        for copy in range(1 + is_duplicated):
            padded = [(row, copy), *string, (row, copy)]
            for start in range(len(string)):
                for end in range(start + 3, len(string) + 1):
                    occurrences[string[start:end]].append(
                        (row, start, padded[start], padded[end + 1])
                    )
    expected = [
        (len(repeat), sorted({match[:2] for match in matches}))
        for repeat, matches in occurrences.items()
        if len({match[2] for match in matches}) > 1
        and len({match[3] for match in matches}) > 1
    ]
    rows = np.array(
        [[*string.encode(), *[PADDING] * (9 - len(string))] for string in strings],
        np.uint8,
    )
    repeats = find_maximal_repeats(
        rows, np.array([*map(len, strings)]), np.array([*strings.values()]), 3
    )
    groups = np.split(
        np.column_stack([repeats.strings, repeats.starts]), repeats.offsets[1:]
    )
    actual = [
        (length, sorted(map(tuple, group.tolist())))
        for length, group in zip(repeats.lengths, groups[:-1], strict=True)
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        MULTI_BLOCK_SEARCH,
        INDIRECT_BLOCK_SEARCH,
        RepeatSearchConfig(min_bytes=7),
    ],
    ids=["default", "scattered", "relayed", "short"],
)
def test_removal_matches_brute_force(spark, search):
    assert collect_marked_repeats(
        documents(spark, make_overlapping_repeat_rows()), search
    ) == brute_force_repeats(make_overlapping_repeat_rows(), search.min_bytes)


def test_sample_documents_match_brute_force_with_single_file_scan(spark, sample):
    docs = read_corpus_table(spark, sample, "documents").select("doc_id", "text")
    assert collect_marked_repeats(docs, RepeatSearchConfig()) == brute_force_repeats(
        to_tuples(docs), 50
    )
    result = remove_repeats(docs)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def test_group_includes_all_occurrences_not_just_adjacent_pairs(spark):
    passage = "The same fifty bytes stand in each of these texts."
    rows = [
        (doc_id, f"{'<' * doc_id}{doc_id}{passage}{doc_id}") for doc_id in range(1, 7)
    ]
    actual = records(find_repeat_groups(documents(spark, rows)), "doc_id")
    assert len({row.pop("group_id") for row in actual}) == 1
    assert actual == [
        {"length": 50, "first_doc_id": 1, "doc_id": n, "start": n + 1}
        for n in range(1, 7)
    ]


@pytest.mark.parametrize(
    "search",
    [RepeatSearchConfig(), RepeatSearchConfig(crowded_key=1)],
    ids=["plain", "scattered"],
)
def test_long_passage_forms_single_group(spark, search):
    first, second = (
        generate_prose(seed, 400).encode("ascii", "ignore").decode()[:1000]
        for seed in (1, 2)
    )
    rows = [(1, f"<{first}#{second}"), (2, f">>{first}%{second}"), (None, f"{first}!")]
    groups_df = find_repeat_groups(documents(spark, rows), search)
    assert groups_df.select("group_id").distinct().count() == 2
    assert Counter(to_tuples(groups_df.select("length", "doc_id", "start"))) == Counter(
        (1000, *occurrence)
        for occurrence in [(1, 1), (2, 2), (None, 0), (1, 1002), (2, 1003)]
    )


@pytest.mark.parametrize(
    ("session", "search"),
    [("spark", RepeatSearchConfig()), ("huge", INDIRECT_BLOCK_SEARCH)],
    ids=["plain", "huge"],
)
def test_repeat_groups_match_brute_force(request, session, search):
    rows = [
        *make_overlapping_repeat_rows(),
        (7, f"{generate_prose(1, 60)} again"),
        (None, f"Again {generate_prose(2, 50)}"),
    ]
    docs = with_conflicting_columns(documents(request.getfixturevalue(session), rows))
    actual = collect_repeat_groups(docs.withColumn("holder", lit(0)), search)
    assert actual == brute_force_repeat_groups(rows, 50)


def test_nested_repeat_does_not_split_enclosing_passage(spark):
    passage = generate_prose(1, 900).encode("ascii", "ignore").decode()[:3000]
    rows = [(1, f"<{passage}"), (2, f">>{passage}!"), (3, f"#{passage[500:2500]}#")]
    groups_df = find_repeat_groups(documents(spark, rows)).select(
        "length", "doc_id", "start"
    )
    inner = [(2000, 1, 501), (2000, 2, 502), (2000, 3, 1)]
    outer = [(3000, 1, 1), (3000, 2, 2)]
    assert sorted(to_tuples(groups_df)) == inner + outer
    assert to_tuples(find_repeat_groups(documents(spark, []))) == []


def test_query_counts_and_hashes_match_brute_force(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (100, f"é{generate_prose(1, 60)} and {generate_prose(2, 50)}è"),
        (101, "a" * 70),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = Counter()
    for id_, spans, kept_bytes in brute_force_repeats(rows, 50).elements():
        n_removed = sum(end - start for start, end in spans)
        expected[
            id_,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ] += 1
    assert Counter(to_tuples(repeated_passages(spark, str(tmp_path)))) == expected


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    passage = generate_prose(5, 30)
    rows = [
        (1, f"é{passage}é"),
        (2, f"Own ĩ{passage}è end"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", lit(-1))
    )
    result = remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    assert sorted(to_tuples(result.select("doc_id", "text", "n_chars"))) == [
        (1, rows[0][1], -1),
        (2, "Own  end", 8),
        (4, None, -1),
        (5, "", -1),
    ]
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize(
    "search", [RepeatSearchConfig(), INDIRECT_BLOCK_SEARCH], ids=["default", "relayed"]
)
def test_empty_input_returns_no_rows(spark, search):
    assert to_tuples(mark_repeats(documents(spark, []), search)) == []
