import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coachyard.llm.arrays import lengths_to_offsets
from coachyard.llm.dart_minhash import WeightedSets, dart_minhash
from coachyard.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from coachyard.llm.tables import read_corpus_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, to_tuples


def brute_force_clusters(rows):
    """Compare all pairs and return (id, lowest id in cluster, cluster size) for each document."""
    shingles = {}
    for id_, text in rows:
        words = text.lower().split()
        shingles[id_] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    clusters = {id_: frozenset([id_]) for id_ in shingles}
    for a, b in combinations(shingles, 2):
        if b not in clusters[a] and not shingles[a].keys().isdisjoint(shingles[b]):
            if (
                5 * (shingles[a] & shingles[b]).total()
                >= 4 * (shingles[a] | shingles[b]).total()
            ):
                merged = clusters[a] | clusters[b]
                clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (id_, min(members), len(members)) for id_, members in clusters.items()
    )


def apply_random_word_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build near-threshold variants, an edit chain, shared boilerplate and two boundary cases."""
    rng = random.Random(0)
    texts = [
        apply_random_word_edits(rng, generate_prose(1, 150), rng.randrange(7))
        for _ in range(70)
    ]
    texts.append(generate_prose(2, 150))
    for _ in range(25):
        texts.append(apply_random_word_edits(rng, texts[-1], 2))
    texts += [
        f"{generate_prose(3, 60)} {generate_prose(100 + seed, 3 + seed)}"
        for seed in range(40)
    ]
    texts += [
        " ".join(generate_prose(4, 54).split()[:num_words]) for num_words in (54, 44)
    ]
    texts += [
        " ".join(generate_prose(5, 54).split()[:num_words]) for num_words in (54, 43)
    ]
    texts += ["Two words", "two  WORDS", "two other words", "la " * 50, "la " * 100]
    return list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 50, [1] * 40),
        ([1], [3]),
        ([1000, 2.5, 7], [400, 90, 7]),
        ([1] * 30_000, [2] * 20_000),
    ],
    ids=["subset", "single", "uneven", "large"],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(first, second):
    elements = np.array([*range(len(first)), *range(len(second))], np.uint64)
    sets = WeightedSets(
        elements,
        np.array(first + second),
        lengths_to_offsets(np.array([len(first), 0, len(second)])),
    )
    first_sig, empty_sig, second_sig = dart_minhash(sets, 4096)
    overlap = sum(map(min, first, second))
    assert (first_sig == second_sig).mean() == pytest.approx(
        overlap / (sum(first + second) - overlap), abs=0.03
    )
    assert first_sig.all() and second_sig.all() and not empty_sig.any()


@pytest.mark.parametrize("slice_shingles", [200_000, 1500])
def test_clusters_match_brute_force(spark, slice_shingles):
    clusters_df = cluster_near_duplicates(
        documents(spark, make_near_duplicate_rows()),
        SimilarityConfig(slice_shingles=slice_shingles),
    )
    assert sorted(to_tuples(clusters_df)) == brute_force_clusters(
        make_near_duplicate_rows()
    )


def test_sample_clusters_match_brute_force_with_salted_joins(huge, data_dir):
    docs = read_corpus_table(huge, str(data_dir / "sf0.001"), "documents").select(
        "doc_id", "text"
    )
    assert sorted(to_tuples(cluster_near_duplicates(docs))) == brute_force_clusters(
        to_tuples(docs)
    )


def test_keeps_one_row_per_cluster(spark):
    duplicates = [
        (None, generate_prose(2, 50)),
        (99, generate_prose(3, 40_000) + " more"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, make_edge_case_rows() + duplicates))
    )
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        {row for row in make_edge_case_rows() if row[1] != ""}
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(cluster_near_duplicates(documents(spark, []))) == []
