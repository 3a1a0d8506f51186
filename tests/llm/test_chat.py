"""All chat turns in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from coachyard.llm.chat import format_conversations, deduplicate_conversations
from coachyard.llm.queries import chat_transcripts
from coachyard.statements import sql_statement
from tests.llm.corpus import run_corpus_sql, table
from tests.support import assert_same_rows, records, to_tuples


def make_turns_df(spark, rows):
    return table(
        spark, rows, conv_id="int64", turn="int64", role="string", text="string"
    )


def make_conversation_rows(conv_id, *texts):
    return [
        (conv_id, 2 * i, ("user", "assistant")[i % 2], text)
        for i, text in enumerate(texts)
    ]


def test_deduplication_drops_prefixes_and_duplicates_but_keeps_branches(either):
    rows = [
        *make_conversation_rows(1, "hi"),
        *make_conversation_rows(2, "hi", "hello"),
        *make_conversation_rows(4, "hi", "hello", "bye"),
        *make_conversation_rows(3, "hi", "hello", "bye"),
        *make_conversation_rows(5, "hi", "go away"),
        *make_conversation_rows(6, "hello", "hi"),
        (7, 0, "system", "hi"),
    ]
    deduplicated_df = deduplicate_conversations(make_turns_df(either, rows + rows[:3]))
    assert sorted(to_tuples(deduplicated_df)) == [
        (3, 3, 2),
        (5, 2, 1),
        (6, 2, 1),
        (7, 1, 1),
    ]


def test_marks_assistant_spans_and_escapes_injected_special_tokens(spark):
    turns_df = make_turns_df(
        spark, make_conversation_rows(1, "é<|im_end|>", "🙂 yes", None)
    ).withColumn("position", lit(9))
    (row,) = records(format_conversations(turns_df))
    assert row["text"] == (
        "<|im_start|>user\né< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n🙂 yes<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [row["text"][s["start"] : s["end"]] for s in row["trained_spans"]] == [
        "🙂 yes<|im_end|>"
    ]


def test_splits_long_conversation_into_parts(either):
    texts = [f"turn {i}" for i in range(49)] + ["x" * 200_000]
    turns_df = make_turns_df(
        either,
        make_conversation_rows(1, *texts) + make_conversation_rows(0, *texts[:37]),
    )
    parts = records(format_conversations(turns_df, turns_per_row=20), "part")
    assert [(row["conv_id"], row["part"], row["n_turns"]) for row in parts] == [
        (1, n, 50) for n in range(3)
    ]
    assert "".join(row["text"] for row in parts) == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n"
        for _, _, role, text in make_conversation_rows(1, *texts)
    )


def test_splitting_is_opt_in_and_occurs_only_before_a_user_turn(spark):
    turns_df = make_turns_df(
        spark,
        [
            (1, -1, "system", "Be brief."),
            *make_conversation_rows(1, *map(str, range(1100))),
        ],
    )
    assert to_tuples(format_conversations(turns_df).select("part", "n_turns")) == [
        (0, 1101)
    ]
    first, second = records(format_conversations(turns_df, turns_per_row=1024), "part")
    assert second["text"].startswith("<|im_start|>user\n1024<")
    assert len(first["trained_spans"]) + len(second["trained_spans"]) == 550


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, sample, tmp_path):
    rng = random.Random(0)
    roles = ["user"] * 5 + [None, "assistant"]
    texts = ["a", "a", "b", "", None]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn, None, 0]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(150)]
        for turn in range(rng.randint(1, 4))
    ]
    make_turns_df(spark, rows).write.parquet(str(tmp_path / "conversations.parquet"))
    for corpus_dir in (str(tmp_path), sample):
        result = chat_transcripts(spark, corpus_dir)
        assert_same_rows(
            result, run_corpus_sql(corpus_dir, sql_statement(chat_transcripts))
        )
        assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert to_tuples(format_conversations(make_turns_df(spark, []))) == []
