import json
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coachyard.llm import simple8b, tokenizer
from coachyard.llm.bpe import (
    Transducer,
    decode_ids,
    detokenizer,
    encode_texts,
    round_trip,
    streaming_encoder,
    compute_lookahead_bound,
)
from coachyard.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from coachyard.llm.tokenizer import TextEncoder, TokenizerFile, library_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import records, new_session_with_settings, to_tuples

TOKENIZER_FILE = TokenizerFile.read()
REFERENCE_TOKENIZER = TOKENIZER_FILE.load()
RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


def expected_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=80)
@given(RUNS, st.integers(0, 5000), st.integers(0, 1500))
def test_simple8b_round_trips_with_full_and_range_decoding(runs, start, length):
    rng = random.Random(start)
    values = np.array(
        [rng.getrandbits(bits) for bits, count in runs for _ in range(count)], np.uint64
    )
    words, blocks = simple8b.encode(values)
    assert simple8b.decode(words).tolist() == values.tolist()
    start, end = min(start, len(values)), min(start + length, len(values))
    assert (
        simple8b.decode_range(words, blocks, start, end).tolist()
        == values[start:end].tolist()
    )


@pytest.mark.parametrize(
    ("values", "words"),
    [
        ([0] * 360, [0, 1 << 60]),
        ([1] * 60, [(3 << 60) - 1]),
        ([1, 2, 3, 32767], [12 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1]),
        ([1, 2, 3, 32768], [13 << 60 | 3 << 40 | 2 << 20 | 1, 15 << 60 | 32768]),
        ([5 << 60 | 9], [5, 15 << 60 | 9]),
    ],
)
def test_simple8b_uses_densest_selector_and_escapes_large_values(values, words):
    assert simple8b.encode(np.array(values, np.uint64))[0].tolist() == words


@pytest.mark.parametrize("encoder", [library_encoder, streaming_encoder])
@settings(max_examples=150)
@given(
    texts=st.lists(
        st.text() | st.text(st.characters(max_codepoint=255)) | st.text("aÉß's.!< 1"),
        min_size=1,
    )
)
def test_encoders_match_reference_tokenizer_on_arbitrary_text(encoder, texts):
    assert encode_to_lists(encoder(TOKENIZER_FILE), texts) == [
        expected_ids(text) for text in texts
    ]


def test_small_windows_and_full_cache_do_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer, "WINDOW_BYTES", 100)
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 900), "end"]
    assert encode_to_lists(TextEncoder(expected_ids, cache_bytes=2000), texts) == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("cache_bytes", [1, 2000, 1 << 20])
def test_similar_words_do_not_share_cache_entries(cache_bytes):
    stems = [
        "a",
        "a\0",
        "A",
        "Ab",
        "AB",
        "J\u030c",
        "j\u030c",
        "It's",
        "é",
        "7",
        "<|endoftext|>x",
    ]
    stems += [
        "a" * length + last
        for length in (21, 22, 23, 24)
        for last in ("a", "b", "\x17")
    ]
    texts = [
        stem + suffix for stem in stems for suffix in ("", ",", "?!", "'.", ";\u0301")
    ] + ["."]
    encoder = TextEncoder(expected_ids, cache_bytes)
    for _ in range(2):
        assert encode_to_lists(encoder, texts) == list(map(expected_ids, texts))


def test_preserves_ids_exceeding_cache_width_or_count_limits():
    ids = {"wide": [70_000, 1], "edge": [65_535], "many": list(range(13)), "none": []}
    encoder = TextEncoder(ids.__getitem__)
    for _ in range(2):
        assert encode_to_lists(encoder, list(ids)) == list(ids.values())


def test_lookahead_bound_covers_cascading_merges():
    assert compute_lookahead_bound([("c", "d"), ("b", "c"), ("a", "b")], "</w>") == 3
    assert compute_lookahead_bound([("a", "b"), ("b", "c"), ("c", "d")], "</w>") == 1
    with pytest.raises(ValueError, match="later merge"):
        compute_lookahead_bound([("ab", "c"), ("a", "b")], "</w>")


@pytest.mark.parametrize("seed", range(30))
def test_streaming_bpe_matches_whole_word_bpe(seed):
    rng = random.Random(seed)
    tokens = [*"abc", "a</w>", "b</w>", "c</w>"]
    merges = []
    for _ in range(rng.randint(1, 12)):
        candidate_pairs = [
            (a, b)
            for a, b in product(tokens, repeat=2)
            if "<" not in a and a + b not in tokens
        ]
        merges.append(
            min(rng.sample(candidate_pairs, 3), key=lambda pair: len("".join(pair)))
        )
        tokens.append("".join(merges[-1]))
    transducer = Transducer(
        {token: id_ for id_, token in enumerate(tokens)}, merges, "</w>"
    )
    for _ in range(20):
        word = "".join(rng.choices("abc", k=300))
        segmented = "".join(f" {symbol} " for symbol in [*word[:-1], f"{word[-1]}</w>"])
        for left, right in merges:
            segmented = segmented.replace(f" {left}  {right} ", f" {left}{right} ")
        ids = [
            id_ for symbol in word for id_ in transducer.feed(symbol)
        ] + transducer.end_word()
        assert [tokens[id_] for id_ in ids] == segmented.split()


def test_very_long_word_is_encoded_in_constant_memory():
    model = json.loads(TOKENIZER_FILE.content)["model"]
    transducer = Transducer(model["vocab"], model["merges"], "</w>")
    word = "".join(
        random.Random(0).choices(["the", "ing", "ha", "tion", "a", "ooo"], k=3000)
    )
    ids = []
    for offset in range(0, len(word), 7):
        ids += transducer.feed(word[offset : offset + 7])
        assert len(transducer.pending) < transducer.capacity < 1000
    assert ids + transducer.end_word() == expected_ids(word)


def test_detokenizer_buffers_multibyte_character_until_complete():
    decoder = detokenizer(TOKENIZER_FILE, as_tokens=False)
    ids = np.array(expected_ids("𓀀"))
    assert [decoder.feed(ids[index : index + 1]) for index in range(len(ids))] == [
        ""
    ] * (len(ids) - 1) + ["𓀀 "]
    assert decoder.feed(ids[:1]) + decoder.finish() == "�"


def test_round_trip_matches_reference_tokenizer_on_edge_case_rows(spark):
    result = round_trip(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        TOKENIZER_FILE,
        as_tokens=True,
    )
    rows = records(result)
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert np.frombuffer(row["packed_ids"], "<u4").tolist() == expected_ids(
            row["text"]
        )
        assert row["decoded"] == REFERENCE_TOKENIZER.decode(
            expected_ids(row["text"]), skip_special_tokens=False
        )
    assert_conflicting_columns_preserved(result)


def test_decoding_returns_normalised_text(spark):
    encoded_df = encode_texts(
        documents(spark, [(1, "Crème  BRÛLÉE,\n日本"), (2, None)]), TOKENIZER_FILE
    )
    assert to_tuples(decode_ids(encoded_df, TOKENIZER_FILE).select("decoded")) == [
        ("crème brûlée , 日本 ",),
        ("",),
    ]
    invalid_df = spark.sql("VALUES (array(-1, NULL, 320, 99999)), (NULL)").toDF("ids")
    assert to_tuples(
        decode_ids(invalid_df, TOKENIZER_FILE, as_tokens=True).select("decoded")
    ) == [("a</w>",), ("",)]


def test_token_files_contain_all_rows_in_doc_id_order(either, output):
    write_token_files(
        with_conflicting_columns(documents(either, make_edge_case_rows()[::-1])),
        output,
        TOKENIZER_FILE,
        end_id=2,
    )
    stored = records(read_token_files(either, output), "start")
    assert [row["doc_id"] for row in stored] == sorted(
        id_ for id_, _ in make_edge_case_rows()[:-1]
    ) + [None]
    assert [row["start"] for row in stored] == [
        0,
        *accumulate(row["n_tokens"] for row in stored[:-1]),
    ]
    actual = Counter(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4").tolist()) for row in stored
    )
    assert actual == Counter(
        (id_, *expected_ids(text), 2) for id_, text in make_edge_case_rows()
    )


def test_reads_arbitrary_token_ranges_with_partition_pruning(spark, output):
    no_coalesce_session = new_session_with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [(doc_id, generate_prose(doc_id, 300)) for doc_id in range(24)]
    write_token_files(
        documents(no_coalesce_session, rows), output, TOKENIZER_FILE, end_id=2
    )
    stream = [id_ for _, text in rows for id_ in (*expected_ids(text), 2)]
    for start, end in [
        (-5, 2**40),
        (1023, 1025),
        (3000, 9001),
        (7, 7),
        (9, 3),
        (2**40, 2**41),
    ]:
        chunks = records(read_token_range(spark, output, start, end), "start")
        ids = np.frombuffer(b"".join(chunk["ids"] for chunk in chunks), "<u4")
        assert ids.tolist() == stream[max(start, 0) : end]
    plan = (
        read_token_range(spark, output, 0, 1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "GreaterThanOrEqual(part,0), LessThanOrEqual(part,0)" in plan


def test_empty_input_returns_no_rows(spark, output):
    write_token_files(documents(spark, []), output, TOKENIZER_FILE, end_id=2)
    assert to_tuples(read_token_files(spark, output)) == []
    assert to_tuples(read_token_range(spark, output, 0, 10)) == []
    assert to_tuples(round_trip(documents(spark, []), TOKENIZER_FILE)) == []


def test_rejects_tokenizer_that_preserves_whitespace(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps(json.loads(TOKENIZER_FILE.content) | {"pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="word ends"):
        TokenizerFile.read(str(tmp_path / "other.json"))
