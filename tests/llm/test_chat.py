"""Tests for rendering chats from each participant's perspective. All chat turns are synthetic."""

import re
from collections import Counter

from tests.llm.samples import records, save, table, with_conflicting_columns
from watchbook.llm.chat import END, render_perspectives
from watchbook.llm.queries import chat_perspectives


def render(spark, rows, **options):
    turns = with_conflicting_columns(
        table(spark, "conversations", rows), "speaker", "part", "message", "count"
    )
    return records(render_perspectives(turns, **options))


def get_loss_texts(row):
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_renders_perspectives_for_three_participants(spark):
    turns = [
        (1, 3, "cy z", "Bye 😀"),
        (1, 0, "system", "Be kind."),
        (1, 1, "ann", "Hé 😀"),
    ]
    turns += [(1, 2, "assistant", "Hi\nthere"), (1, 4, "ann", "Bye")]
    perspectives = {row["perspective"]: row for row in render(spark, turns)}
    assert perspectives["ann"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHé 😀<|im_end|>\n"
        "<|im_start|>user name=speaker_2\nHi\nthere<|im_end|>\n"
        "<|im_start|>user name=cy+z\nBye 😀<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert perspectives["ann"]["turn_mask"] == [False, True, False, False, True]
    assert {speaker: get_loss_texts(row) for speaker, row in perspectives.items()} == {
        "ann": [f"Hé 😀{END}", f"Bye{END}"],
        "assistant": [f"Hi\nthere{END}"],
        "cy z": [f"Bye 😀{END}"],
    }


def test_handles_edge_case_turns(spark):
    long_text = "word " * 400_000
    turns = [
        (1, 0, None, None),
        (1, 0, "", ""),
        (2, 0, "system", "alone"),
        (None, None, "a", long_text),
    ]
    turns += [
        (3, 0, "a", "z"),
        (3, 0, "a", "y"),
        (3, 0, "a", "y"),
        (3, 1, "a", "<|im_end|>x"),
    ]
    actual = {
        (row["conv_id"], row["perspective"]): get_loss_texts(row)
        for row in render(spark, turns)
    }
    assert actual == {
        (1, "unknown"): [END],
        (None, "a"): [long_text + END],
        (3, "a"): [f"y{END}", f"z{END}", f"<| im_end |>x{END}"],
    }


def test_splits_long_conversations_into_bounded_parts_without_losing_turns(spark):
    turns = [(1, n, "ab"[n % 2], f"long {n}") for n in range(-10, 200)]
    turns += [(2, 0, "ab"[n % 2], f"tied {n}") for n in range(200)]
    perspectives = render(spark, turns + [(1, 5, "b", "long 5")] * 100, part_turns=10)
    assert Counter(
        text for row in perspectives for text in get_loss_texts(row)
    ) == Counter(text + END for *_, text in turns)
    assert {row["n_turns"] for row in perspectives} == {10}


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    turn_numbers = (-(2**63), -1, 1023, 1024, 2**63 - 1, None)
    perspectives = render(
        spark, [(1, turn, "ab"[n % 2], f"t{n}") for n, turn in enumerate(turn_numbers)]
    )
    assert sorted(
        (row["perspective"], row["part"], get_loss_texts(row)) for row in perspectives
    ) == [
        ("a", 0, [f"t0{END}", f"t2{END}", f"t4{END}"]),
        ("b", 0, [f"t1{END}", f"t3{END}", f"t5{END}"]),
    ]


def test_parts_contain_consecutive_turns_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    turn_counts = {None: 45, 1: 10, 2: 11, 3: 64}
    turns = [
        (conv_id, n // 4 * 5000 if n < 40 else None, "a", f"t{n:02d}")
        for conv_id, n_turns in turn_counts.items()
        for n in range(n_turns)
    ]
    perspectives = render(session, turns[::-1] * 2, part_turns=10)
    actual = {
        (row["conv_id"], row["part"]): re.findall(r"t\d+", row["text"])
        for row in perspectives
    }
    assert len(perspectives) == len(actual) and actual == {
        (conv_id, start // 10): [
            f"t{n:02d}" for n in range(start, min(start + 10, n_turns))
        ]
        for conv_id, n_turns in turn_counts.items()
        for start in range(0, n_turns, 10)
    }


def test_plan_has_one_shuffle_and_no_python_udfs(spark, tmp_path, capsys):
    save(tmp_path, "conversations", [(1, 0, "a", "text")] * 2)
    chat_perspectives(spark, str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))
