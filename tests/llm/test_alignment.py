"""Test alignments against a reference that encodes whole texts with both tokenizer libraries."""

import hashlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm.alignment import align_tokens, count_links, score_links, token_groups
from coachyard.llm.queries import token_alignment
from coachyard.llm.shared_cuts import mark_group_ends, find_overlapping_tokens
from coachyard.llm.token_pairs import TokenizerPair, pair_encoder
from coachyard.llm.tokenizer import BYTE_SYMBOLS
from coachyard.scratch import materialize_bulk
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, to_tuples

TOKENIZER_EDGE_CASES = [
    "a ",
    " ",
    "a  b   c\n d",
    "lower ▁ block",
    "<s> x</s> <unk> <0x41>",
    "é \xa0 é  b",
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.read()


@pytest.fixture(scope="module")
def tokenize(pair):
    """Return a function that encodes a text as one list of (id, start, end) per tokenizer."""
    tokenizer_a = pair.load_a()
    tokenizer_b = pair.load_b()

    def decode_a(token_id):
        return bytes(map(BYTE_SYMBOLS.index, tokenizer_a.id_to_token(token_id)))

    def decode_b(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def tokenize_text(text):
        if not text:
            return [], []
        encodings = []
        for ids, decode in (
            (tokenizer_a.encode(f" {text}").ids, decode_a),
            (tokenizer_b.encode(text), decode_b),
        ):
            token_bytes = list(map(decode, ids))
            if b"".join(token_bytes) != f" {text}".encode():
                return [], []
            spans = pairwise(accumulate(map(len, token_bytes), initial=0))
            encodings.append(
                [(token_id, *span) for token_id, span in zip(ids, spans, strict=True)]
            )
        return encodings

    return tokenize_text


def reference_alignment_groups(tokens_a, tokens_b):
    boundaries = sorted(
        {0} | {end for _, _, end in tokens_a} & {end for _, _, end in tokens_b}
    )
    group_by_offset = {
        offset: start
        for start, end in pairwise(boundaries)
        for offset in range(start, end)
    }
    groups = {start: ([], [], start, end) for start, end in pairwise(boundaries)}
    for side, tokens in enumerate((tokens_a, tokens_b)):
        for token_id, start, _ in tokens:
            groups[group_by_offset[start]][side].append(token_id)
    return tuple(
        (tuple(ids_a), tuple(ids_b), *span) for ids_a, ids_b, *span in groups.values()
    )


def reference_alignment_links(tokens_a, tokens_b):
    tokens_by_byte = (
        [token for token in tokens for _ in range(*token[1:])]
        for tokens in (tokens_a, tokens_b)
    )
    return [
        (token_a[0], token_b[0])
        for token_a, token_b in set(zip(*tokens_by_byte, strict=True))
    ]


def reference_alignment_scores(links_by_doc):
    counts = Counter(link for links in links_by_doc for link in set(links))
    max_counts = {a: count for (a, _), count in reversed(counts.most_common())}
    return [
        (
            len(links),
            sum(counts[a, b] == max_counts[a] for a, b in links),
            sum(map(counts.get, links)),
        )
        for links in links_by_doc
    ]


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(["", "", "a", "a", "b", "b", "ab"])), max_size=5)
)
def test_finds_all_shared_boundaries_and_overlapping_tokens(texts):
    markers = [marker for text in texts for marker in [*text[:-1], "ab"] if text]
    ends_a, ends_b = (
        np.flatnonzero([side in marker for marker in markers]) + 1 for side in "ab"
    )
    text_offsets = list(accumulate(map(len, texts), initial=0))
    is_group_end = mark_group_ends(
        ends_a,
        ends_b,
        *(np.searchsorted(ends, text_offsets, "right") for ends in (ends_a, ends_b)),
    )
    assert (
        ends_a[is_group_end[0]].tolist()
        == ends_b[is_group_end[1]].tolist()
        == sorted(set(ends_a) & set(ends_b))
    )
    tokens_by_byte = (
        np.searchsorted(ends, range(len(markers)), "right") for ends in (ends_a, ends_b)
    )
    assert list(zip(*find_overlapping_tokens(ends_a, ends_b), strict=True)) == sorted(
        set(zip(*tokens_by_byte, strict=True))
    )


def test_long_span_without_shared_boundary_forms_one_group():
    ends_a = np.arange(2, 2_000_001, 2)
    ends_b = np.append(np.arange(1, 2_000_000, 2), 2_000_000)
    is_group_end = mark_group_ends(
        ends_a, ends_b, np.array([0, len(ends_a)]), np.array([0, len(ends_b)])
    )
    assert [np.flatnonzero(mask).tolist() for mask in is_group_end] == [
        [len(ends_a) - 1],
        [len(ends_b) - 1],
    ]


@settings(max_examples=300)
@given(st.lists(st.text("ab É×1's.,!\r\n\t    \x85\xa0 ▁日🙂") | st.text(), max_size=6))
def test_segmented_encoding_matches_whole_text_encoding(pair, tokenize, texts):
    for side, tokens in enumerate(
        pair_encoder(pair).encode(pa.array(texts, pa.string()))
    ):
        actual = [
            tokens.ids[start:end].tolist() for start, end in pairwise(tokens.offsets)
        ]
        assert actual == [
            [token[0] for token in tokenize(text)[side]] for text in texts
        ]


def test_token_alignment_matches_python_reference(spark, tokenize, tmp_path):
    rows = [
        *make_edge_case_rows(),
        *enumerate(TOKENIZER_EDGE_CASES, 100),
        *[(n, generate_prose(n % 9, 80)) for n in range(200, 230)],
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    tokenized_docs = [tokenize(text) for _, text in rows]
    scores = reference_alignment_scores(
        [reference_alignment_links(*encodings) for encodings in tokenized_docs]
    )
    expected = Counter()
    for (doc_id, _), (tokens_a, tokens_b), score in zip(
        rows, tokenized_docs, scores, strict=True
    ):
        groups = reference_alignment_groups(tokens_a, tokens_b)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
        expected[doc_id, len(tokens_a), len(tokens_b), len(groups), *score, digest] += 1
    assert (103, 0, 0, 0, 0, 0, 0, "") in expected
    assert to_multiset(token_alignment(spark, str(tmp_path))) == expected


def test_scores_and_groups_match_reference_above_broadcast_limit(spark, pair, tokenize):
    rows = [(n % 7, generate_prose(n % 9, 40)) for n in range(20)] + [
        (None, None),
        (0, generate_prose(0, 40)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    aligned_df = materialize_bulk(align_tokens(docs, pair))
    scored_df = score_links(
        aligned_df, count_links(aligned_df, pair), pair, max_broadcast_pairs=40
    )
    scored_df = materialize_bulk(
        scored_df.withColumn("groups", token_groups(spark, pair))
    )
    assert_conflicting_columns_preserved(scored_df, replaced=["alignment", "n_links"])
    tokenized_docs = [tokenize(text) for _, text in rows]
    scores = reference_alignment_scores(
        [reference_alignment_links(*encodings) for encodings in tokenized_docs]
    )
    assert to_multiset(
        scored_df.select("text", "groups", "n_links", "n_best", "count_sum")
    ) == Counter(
        (text, reference_alignment_groups(*encodings), *score)
        for (_, text), encodings, score in zip(
            rows, tokenized_docs, scores, strict=True
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_corpus_without_tokens_has_no_links(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_tuples(token_alignment(spark, str(tmp_path))) == [
        (1, *[0] * 6, "")
    ] * len(rows)
