"""Tests for conversation repair. All turns are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from profitloom.llm import conversation_repair
from profitloom.llm.conversation_repair import repair_conversations
from profitloom.llm.turn_edits import START, best_edits
from tests.llm.corpus import LONG_TEXT, make_documents
from tests.llm.plain_repair import reference_repair
from tests.support import assert_same_rows, collect_rows, settings

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "tool",
    "User",
    "unknown",
    "",
    None,
]
TEXTS = [f"Line {n}{end}" for n in range(6) for end in (".", "!\n", "? ", "", ",")] + [
    "",
    " \t\x0b",
    "\xa0",
    None,
]


def random_turns(seed: int, conv_id: int | None, count: int) -> list[tuple]:
    rng = Random(seed)
    turn_numbers = rng.choices([None, *range(2 * count)], k=count)
    rows = [
        (conv_id, turn, rng.choice(ROLES), rng.choice(TEXTS)) for turn in turn_numbers
    ]
    return rows + rng.choices(rows, k=rng.choice([0, 0, 1, 2]))


def assert_matches_reference_repair(repairs, rows: list[tuple]) -> None:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    expected = {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
    assert_same_rows(
        collect_rows(repairs.report()),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    expected_turns = [
        (conv_id, turn, *line)
        for conv_id, (_, lines) in expected.items()
        for turn, line in enumerate(lines)
    ]
    assert_same_rows(
        collect_rows(repairs.turns(), "conv_id", "turn", "role", "text"), expected_turns
    )


@pytest.mark.parametrize(
    ("marks", "cost", "audit"),
    [
        ("", 0, ""),
        ("suaua", 0, "KKKKK"),
        ("s", 2, "D"),
        ("uu", 1, "KR"),
        ("uua", 2, "DKK"),
        ("su", 2, "RR"),
        ("uA", 4, "DD"),
        ("u-ua", 4, "DDKK"),
        ("xsua", 2, "DKKK"),
    ],
)
def test_best_edits_match_hand_computed_results(marks, cost, audit):
    assert best_edits(marks)[START] == (cost, audit)


@pytest.mark.parametrize("block_turns", [512, 2], ids=["whole", "in blocks"])
def test_repairs_match_exhaustive_search(spark, block_turns):
    rows = [
        row for n in range(400) for row in random_turns(n, n or None, 1 + (n + 5) % 8)
    ]
    rows += [(-1, 0, "user", LONG_TEXT + "?"), (-1, 1, "assistant", "Ünï 😀 \x00.")] * 2
    Random(0).shuffle(rows)
    assert_matches_reference_repair(
        repair_conversations(make_documents(spark, rows, TURNS_SCHEMA), block_turns),
        rows,
    )


def test_skewed_conversation_is_repaired_across_tasks(spark, monkeypatch):
    rng = Random(1)
    hot_key_rows = [
        (
            0,
            n // 2,
            rng.choice(ROLES),
            f"Line {rng.randrange(3000)}{rng.choice('...,')}",
        )
        for n in range(1200)
    ]
    rows = (
        hot_key_rows
        + hot_key_rows[:1] * 300
        + [row for n in range(1, 600) for row in random_turns(n, n, 5)]
    )
    turns_df = make_documents(spark, rows, TURNS_SCHEMA)
    unsplit_repairs = repair_conversations(turns_df, block_turns=len(rows))
    monkeypatch.setattr(conversation_repair, "_BLOCK_CHARACTERS", 700)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        split_repairs = repair_conversations(turns_df, block_turns=100)

    assert (
        unsplit_repairs.blocks is None
        and split_repairs.whole.filter("conv_id = 0").isEmpty()
    )
    assert (
        split_repairs.blocks.selectExpr("shiftright(block, 33)").distinct().count() == 8
    )
    assert collect_rows(split_repairs.report()) == collect_rows(
        unsplit_repairs.report()
    )
    assert collect_rows(split_repairs.turns()) == collect_rows(unsplit_repairs.turns())


def test_repaired_turns_include_lineage(spark):
    rows = [(1, 3, "user", "Hello?"), (1, 4, "user", "Hello?"), (1, 7, "tool", "Yes.")]
    repaired_df = repair_conversations(
        make_documents(spark, rows, TURNS_SCHEMA)
    ).turns()
    assert collect_rows(repaired_df) == [
        (1, 0, "user", "Hello?", "K", 3),
        (1, 1, "assistant", "Yes.", "R", 7),
    ]


def test_empty_input_returns_no_rows(spark):
    repairs = repair_conversations(make_documents(spark, [], TURNS_SCHEMA))
    assert repairs.report().isEmpty() and repairs.turns().isEmpty()
