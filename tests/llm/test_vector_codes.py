"""Test that product quantization with metric trees matches brute-force nearest-centroid search."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm.anchor_tree import Forest
from coachyard.llm.queries import vector_codes
from coachyard.llm.vector_codes import encode_vectors, fit_codebooks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import to_multiset, to_tuples

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def to_arrow_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=True)) for row in rows], SCHEMA
    )


def write_embedding_corpus(corpus_dir, rows):
    (corpus_dir / "embeddings.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            to_arrow_table(rows[part::3]),
            corpus_dir / "embeddings.parquet" / f"{part}.parquet",
        )
    return str(corpus_dir)


def reference_vector_codes(rows):
    valid_rows = [
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    codes = [""] * len(valid_rows)
    errors = [0] * len(valid_rows)
    components = []
    for subvectors in np.split(
        np.array([[math.floor(4096 * x) for x in row[1]] for row in valid_rows]),
        8,
        axis=1,
    ):
        codebook = subvectors[:16].copy()
        for _ in range(6):
            nearest = ((subvectors[:, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
            for cluster in set(nearest):
                codebook[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        for index, distances in enumerate(
            ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
        ):
            codes[index] += f"{distances.argmin():02x}"
            errors[index] += distances.min()
        components += codebook.ravel().tolist()
    error_by_label = Counter()
    for row, error in zip(valid_rows, errors, strict=True):
        error_by_label[row[2]] += error
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return Counter(
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors, strict=True)
    )


@settings(max_examples=60)
@given(
    seed=st.integers(0, 999),
    size=st.sampled_from([1, 2, 17, 300]),
    spread=st.sampled_from([1, 2, 4, 4000]),
    offset=st.sampled_from([0, -(10**8)]),
    leaf_size=st.sampled_from([1, 16]),
)
def test_tree_assignments_and_totals_match_brute_force_including_ties(
    seed, size, spread, offset, leaf_size
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        offset + rng.integers(spread, size=(3, n, 2)) for n in (size, 9)
    )
    forest = Forest.over(points.astype(np.int32), leaf_size)
    nearest = (
        ((points[:, :, None] - centroids[:, None]) ** 2).sum(axis=3).argmin(axis=2)
    )
    assert np.array_equal(forest.nearest(centroids), nearest)
    membership = nearest[:, None] == np.arange(9)[:, None]
    counts, sums = forest.totals(centroids)
    assert np.array_equal(counts, membership.sum(axis=2)) and np.array_equal(
        sums, membership @ points
    )


def test_assigns_whole_subtrees_without_computing_point_distances():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4000, 4000, (1, 16, 8))
    points = centroids[:, rng.integers(16, size=4000)] + rng.integers(
        -50, 50, (1, 4000, 8)
    )
    forest = Forest.over(points)
    nodes, _, candidates = forest.descend(centroids)
    assert len(nodes) <= 32 and (candidates.sum(axis=1) == 1).all()
    assert forest.counts[nodes].sum() == 4000


@pytest.mark.parametrize("size", [5, 900])
def test_query_matches_reference_k_means(spark, tmp_path, size):
    vectors = (
        np.random.default_rng(size).normal(0, 0.2, (size, 16)).astype("f4").tolist()
    )
    rows = [
        (3 * n - 40, vectors[n if n % 3 else 0], n % 4 or None) for n in range(size)
    ]
    invalid_vectors = [
        None,
        *([x, *vectors[1][1:]] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [rows[1], (-37, vectors[2], 1), (None, vectors[4], 9)]
    rows += [(-100 - n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    assert to_multiset(
        vector_codes(spark, write_embedding_corpus(tmp_path, rows[::-1]))
    ) == reference_vector_codes(rows)


def test_invalid_vectors_are_retained_with_null_codes(spark):
    valid_rows = [(1, [0.5, -0.25, 0, 1], 0), (2, [1, 1, 1, 1], 0)]
    invalid_rows = [
        (-1, [1, 2], 0),
        (-2, [1, 2, 3], 0),
        (-3, [], 0),
        (-4, None, 0),
        (-5, [1e30, 0, 0, 0], 0),
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame(to_arrow_table(valid_rows + invalid_rows))
    )
    codebooks = fit_codebooks(vectors, parts=2)
    encoded_df = encode_vectors(vectors, codebooks)
    assert_conflicting_columns_preserved(encoded_df, replaced=["code"])
    assert sorted(to_tuples(encoded_df.select("vec_id", "code", "error"))) == [
        *((vec_id, None, None) for vec_id in range(-5, 0)),
        (1, b"\0\0", 0),
        (2, b"\1\1", 0),
    ]
    assert codebooks.decode(b"\0\1") == pytest.approx([0.5, -0.25, 1, 1], abs=1 / 4096)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert vector_codes(spark, write_embedding_corpus(tmp_path, [])).isEmpty()
