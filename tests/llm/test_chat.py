"""Tests for deduplicating snapshots into their longest conversation. All chat turns here are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from gaugelake.llm import chat, queries
from gaugelake.llm.chat import ChatTemplate, format_conversations
from tests.llm.support import stored_rows, table
from tests.support import get_executed_plan, group_rows, collect_rows

TURNS = "conv_id long, turn long, role string, text string"


def expected_maximal_texts(rows: list[tuple]) -> dict[int, str]:
    conversations = {
        conv_id: [turn[2:] for turn in turns]
        for conv_id, turns in group_rows(sorted(set(rows)), lambda row: row[0]).items()
    }
    return {
        conv_id: "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
        for conv_id, messages in conversations.items()
        if not any(
            other[: len(messages)] == messages
            and (len(other) > len(messages) or other_id < conv_id)
            for other_id, other in conversations.items()
        )
    }


def reassemble_texts(result) -> dict[int, str]:
    parts = group_rows(
        sorted(collect_rows(result, "conv_id", "part", "text")), lambda row: row[0]
    )
    return {conv_id: "".join(row[2] for row in rows) for conv_id, rows in parts.items()}


@pytest.mark.parametrize("part_turns", [3, 4096])
def test_keeps_only_maximal_conversations(spark, part_turns):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            first_turn + step * index,
            ["user", "assistant"][index % 2],
            rng.choice("aab"),
        )
        for conv_id in range(150)
        for first_turn, step in [(rng.randint(0, 2), rng.randint(1, 2))]
        for index in range(rng.randint(1, 8))
    ]
    result = format_conversations(
        table(spark, rows + rows[:20], TURNS), part_turns=part_turns
    )
    assert reassemble_texts(result) == expected_maximal_texts(rows)


def test_renders_edge_case_turns(spark):
    long_reply = "é🙂" * 50_000
    rows = [
        (1, 0, None, "hi"),
        (1, 1, "assistant", None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 3, "assistant", long_reply),
        (1, None, "user", "lost"),
        (None, 0, "user", "stray"),
        (2, 0, "user", "same"),
        (3, 7, "user", "same"),
    ]
    turns = table(spark, rows, TURNS).withColumns(
        {name: F.lit(0) for name in ("block", "turns", "depth")}
    )
    first_part, null_turn_part, deduplicated = sorted(
        collect_rows(format_conversations(turns, ChatTemplate("[", "]", ";")))
    )
    assert first_part[:5] == (
        1,
        0,
        5,
        1,
        f"[unknown]hi;[assistant];[user]a;[user]b;[assistant]{long_reply};",
    )
    assert [first_part[4][span["start"] : span["end"]] for span in first_part[5]] == [
        ";",
        f"{long_reply};",
    ]
    assert null_turn_part == (1, 1, 1, 1, "[user]lost;", [])
    assert deduplicated == (2, 0, 1, 2, "[user]same;", [])


def test_tied_turns_are_compared_in_render_order(spark):
    tied_turns = [
        (1, 0, "user", f"the same opening, then {suffix}") for suffix in "abcdef"
    ]
    template = ChatTemplate("", ":", ";")
    (text,) = reassemble_texts(
        format_conversations(table(spark, tied_turns, TURNS), template)
    ).values()
    snapshot = [
        (0, turn, *message.split(":"))
        for turn, message in enumerate(text.split(";")[:4])
    ]
    assert reassemble_texts(
        format_conversations(table(spark, snapshot + tied_turns[::-1], TURNS), template)
    ) == {1: text}


def test_stored_intermediate_results_exclude_text(spark, monkeypatch):
    stored_schemas = []
    monkeypatch.setattr(
        chat, "store", lambda df: stored_schemas.append(df.schema.simpleString()) or df
    )
    format_conversations(table(spark, [], TURNS))
    assert stored_schemas and not any("text" in schema for schema in stored_schemas)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(table(spark, [], TURNS)).isEmpty()


def test_renders_corpus_without_python_udfs(spark, data_root):
    result = queries.chat_transcripts(spark, data_root / "sf0.01")
    rows = stored_rows(
        data_root / "sf0.01", "conversations", "conv_id", "turn", "role", "text"
    )
    assert reassemble_texts(result) == expected_maximal_texts(rows)
    assert not any(
        node in get_executed_plan(result) for node in ("Python", "InArrow", "Pandas")
    )
