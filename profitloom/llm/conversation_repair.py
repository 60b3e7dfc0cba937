"""Repair conversations so that user and assistant turns strictly alternate after an optional system turn."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitloom.functions.sql import named_columns
from profitloom.llm.rows import HASH_KEY_SQL, select_typed_columns
from profitloom.llm.tasks import iter_rows, transform_batches, transform_rows
from profitloom.llm.turn_edits import (
    EDIT_COSTS,
    END,
    START,
    DROP_MARKER,
    best_edits,
    find_best_entry_states,
    compute_transition_weights,
    get_expected_role,
    get_next_state,
)
from profitloom.skew import join_lookup
from profitloom.sources.scratch import stage

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_BLOCK_CHARACTERS = 4 << 20
_WHITESPACE = " \t\n\v\f\r"
_VALID_TRANSITIONS = ("su", "ua", "au")
_SORT_COLUMNS = ("conv_id", "turn", "role", "text")
_TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, copies BIGINT, said_before BOOLEAN"
_POSITION_SCHEMA = "STRUCT<turn BIGINT, initial STRING>"
_BLOCK_SCHEMA = f"conv_id BIGINT, block BIGINT, crossings ARRAY<ARRAY<BIGINT>>, last {_POSITION_SCHEMA}, turns ARRAY<STRUCT<{_TURN_SCHEMA}>>"
_REPAIRED_BLOCK_SCHEMA = f"""conv_id BIGINT, block BIGINT, {", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)}, audit STRING,
    turns ARRAY<STRUCT<role STRING, text STRING, edit STRING, old_turn BIGINT>>"""
_TRANSCRIPT_SQL = (
    r"array_join(transform(turns, it -> concat(it.role, ':', it.text)), '\n')"
)


class _Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: str
    copies: int = 1
    said_before: bool = False


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations: ``whole`` holds the short ones, and ``blocks`` the blocks of the long ones, if any."""

    whole: DataFrame
    blocks: DataFrame | None = None

    def turns(self) -> DataFrame:
        """Return the repaired turns: ``conv_id``, ``turn`` (0-based), ``role``, ``text``, ``edit`` and ``old_turn``."""
        with_offsets = self.whole.withColumn("turns_before", F.lit(0))
        if self.blocks is not None:
            block_sizes = self.blocks.selectExpr(
                "conv_id", "block", "size(turns) AS size"
            )
            offset_columns = named_columns(
                turns_before="sum(size) OVER (PARTITION BY conv_id ORDER BY block) - size"
            )
            with_offsets = with_offsets.unionByName(
                self.blocks.join(block_sizes.select("block", *offset_columns), "block")
            )
        exploded = with_offsets.selectExpr(
            "conv_id", "turns_before", "posexplode(turns) AS (place, it)"
        )
        return exploded.selectExpr(
            "conv_id", "bigint(turns_before + place) AS turn", "it.*"
        )

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.
        ``audit`` has a one-letter code for every edit. The digest covers the repaired ``role:text`` lines.
        """
        report = self.whole.select(
            "conv_id",
            *COUNT_COLUMNS,
            "audit",
            *named_columns(repaired_sha256=f"sha2({_TRANSCRIPT_SQL}, 256)"),
        )
        if self.blocks is None:
            return report
        sorted_blocks = self.blocks.repartition("conv_id").sortWithinPartitions(
            "conv_id", "block"
        )
        transcripts = sorted_blocks.select(
            "conv_id",
            *named_columns(transcript=_TRANSCRIPT_SQL),
            "audit",
            *COUNT_COLUMNS,
        )
        return report.union(
            transform_batches(transcripts, _aggregate_blocks, report.schema.toDDL())
        )


def repair_conversations(turns: DataFrame, block_turns: int = 512) -> RepairResult:
    """Detect faults in each conversation and apply the minimum-cost edits that make its roles match ``(s?(ua)+)?``.

    Each turn is classified by the first fault that applies: *blank*, a *duplicate* of an earlier role and text, or
    *truncated* if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. Edit costs are
    defined in ``turn_edits``, and ties are broken by the audit string that sorts first in ASCII order.

    Args:
        turns: Rows with ``conv_id``, ``turn``, ``role`` and ``text``.
        block_turns: Maximum number of turns held in memory at once. A conversation with more turns, or with several
            megabytes of text, is sorted across the cluster and repaired in blocks, with the same result.

    Null ids form one conversation, null turn numbers sort first, and a null role or text is treated as empty. Rows
    with the same turn number are ordered by role and text, so a repeated row is a duplicate of the adjacent one. Texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    rows = select_typed_columns(
        turns, conv_id="BIGINT", turn="BIGINT", role="STRING", text="STRING"
    ).fillna("")
    # Wrap the id in a struct to get a null-safe join key.
    rows = rows.select("*", *named_columns(conversation="struct(conv_id)"))
    is_long = named_columns(
        is_long=f"count(*) > {block_turns} OR sum(octet_length(text)) > {_BLOCK_CHARACTERS}"
    )
    long_conversations = stage(
        rows.groupBy("conversation").agg(*is_long).filter("is_long")
    )
    if long_conversations.isEmpty():
        return RepairResult(_repair_whole_conversations(rows))
    short_df, long_df = (
        join_lookup(rows, long_conversations, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    return RepairResult(
        _repair_whole_conversations(short_df),
        stage(_repair_in_blocks(stage(_split_into_blocks(long_df, block_turns)))),
    )


def _repair_whole_conversations(rows: DataFrame) -> DataFrame:
    def repair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        # Cache the solutions, since short conversations have few distinct patterns.
        solver = lru_cache(1 << 12)(best_edits)
        for conv_id, turns in groupby(iter_rows(batches), itemgetter(0)):
            yield conv_id, 0, *_repair_block(
                [_Turn(*turn) for turn in turns], None, START, END, solver
            )

    sorted_df = (
        rows.select(*_SORT_COLUMNS)
        .repartition("conv_id")
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    return transform_batches(sorted_df, repair_partition, _REPAIRED_BLOCK_SCHEMA)


def _split_into_blocks(rows: DataFrame, block_turns: int) -> DataFrame:
    """Split long conversations into consecutive blocks, each with its transition weights and last turn position."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, numbered_rows in groupby(iter_rows(batches), itemgetter(1)):
            for block_id, turns in _chunk_turns(numbered_rows, block_turns):
                last_position = turns[-1].turn, turns[-1].role[:1]
                yield conv_id, block_id, compute_transition_weights(
                    _encode_turns(turns, _detect_faults(turns))
                ), last_position, turns

    dedup_key_sql = HASH_KEY_SQL.format("to_json(struct(conv_id, role, text))")
    keyed_df = rows.select(*_SORT_COLUMNS, *named_columns(said=dedup_key_sql))
    first_occurrences = (
        keyed_df.groupBy("said")
        .agg(*named_columns(first="min(struct(turn))", times="count(*)"))
        .filter("times > 1")
    )
    distinct_df = keyed_df.groupBy(*_SORT_COLUMNS, "said").agg(
        *named_columns(copies="count(*)")
    )
    flagged_df = join_lookup(distinct_df, first_occurrences, ["said"], "left").select(
        *_SORT_COLUMNS,
        "copies",
        *named_columns(said_before="ifnull(first != struct(turn), false)"),
    )
    sorted_df = flagged_df.repartitionByRange(
        *_SORT_COLUMNS[:-1], F.substring("text", 1, 256)
    ).sortWithinPartitions(*_SORT_COLUMNS)
    return transform_batches(
        sorted_df.selectExpr("monotonically_increasing_id() AS serial", "*"),
        build_blocks,
        _BLOCK_SCHEMA,
    )


def _chunk_turns(
    numbered_rows: Iterable[tuple], block_turns: int
) -> Iterator[tuple[int, list[_Turn]]]:
    """Yield the turns in blocks of bounded size, each with the id of its last row."""
    turns, num_chars = [], 0
    for row_id, *row in numbered_rows:
        turns.append(_Turn(*row))
        num_chars += len(turns[-1].text)
        if len(turns) == block_turns or num_chars >= _BLOCK_CHARACTERS:
            yield row_id, turns
            turns, num_chars = [], 0
    if turns:
        yield row_id, turns


def _repair_in_blocks(blocks: DataFrame) -> DataFrame:
    """Choose boundary states from each block's 16 transition weights alone, then repair the blocks independently."""

    def resolve_boundaries(chain: list[dict]) -> Iterator[tuple]:
        entry_states = find_best_entry_states([block["crossings"] for block in chain])
        prev_positions = [None, *(block["last"] for block in chain)]
        return zip(
            (block["block"] for block in chain),
            prev_positions,
            entry_states,
            [*entry_states[1:], END],
        )

    def repair(
        block: int,
        conv_id: int | None,
        turns: list[dict],
        before: dict | None,
        entry: int,
        goal: int,
    ):
        yield conv_id, block, *_repair_block(
            [_Turn(**turn) for turn in turns], before, entry, goal, best_edits
        )

    chains = blocks.groupBy("conv_id").agg(
        *named_columns(chain="sort_array(collect_list(struct(block, crossings, last)))")
    )
    boundaries = transform_rows(
        chains.select("chain"),
        resolve_boundaries,
        f"block BIGINT, before {_POSITION_SCHEMA}, entry INT, goal INT",
    )
    joined_df = blocks.select("block", "conv_id", "turns").join(
        stage(boundaries), "block"
    )
    return transform_rows(joined_df, repair, _REPAIRED_BLOCK_SCHEMA)


def _detect_faults(turns: list[_Turn]) -> list[str | None]:
    faults, seen = [], set()
    for turn in turns:
        last_char = turn.text.rstrip(_WHITESPACE)[-1:]
        if not last_char:
            faults.append("blank")
        elif turn.said_before or (turn.role, turn.text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if last_char in ".!?" else "truncated")
        seen.add((turn.role, turn.text))
    return faults


def _encode_turns(turns: list[_Turn], faults: list[str | None]) -> str:
    role_codes = (
        turn.role[0] if turn.role.startswith(("s", "u", "a")) else "x" for turn in turns
    )
    return "".join(
        {None: code, "truncated": code.upper()}.get(fault, DROP_MARKER)
        for code, fault in zip(role_codes, faults)
    )


def _repair_block(
    turns: list[_Turn],
    before: dict | None,
    state: int,
    end_state: int,
    solver: Callable,
) -> tuple:
    """Return a block's ``COUNT_COLUMNS``, audit and repaired turns. ``before`` is the preceding turn's position."""
    faults = _detect_faults(turns)
    cost, edits = solver(_encode_turns(turns, faults), end_state)[state]
    audit = []
    repaired = []
    remaining_turns = iter(turns)
    for edit in edits:
        turn = _Turn(None, None, "", "") if edit == "I" else next(remaining_turns)
        audit.append(edit + "D" * (turn.copies - 1))
        if edit != "D":
            role = turn.role if edit == "K" else get_expected_role(state)
            repaired.append((role, turn.text, edit, turn.turn))
            state = get_next_state(role)

    positions = ([tuple(before.values())] if before else []) + [
        (turn.turn, turn.role[:1]) for turn in turns
    ]
    turn_numbers = [number for number, _ in positions if number is not None]
    num_repeats = sum(turn.copies - 1 for turn in turns)
    num_blank_repeats = sum(
        turn.copies - 1 for turn, fault in zip(turns, faults) if fault == "blank"
    )
    return (
        sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)),
        faults.count("blank") + num_blank_repeats,
        faults.count("duplicate") + num_repeats - num_blank_repeats,
        faults.count("truncated"),
        sum(
            prev + curr not in _VALID_TRANSITIONS
            for (_, prev), (_, curr) in pairwise(positions)
        )
        + num_repeats,
        cost + EDIT_COSTS["D"] * num_repeats,
        "".join(audit),
        repaired,
    )


def _aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one report row per conversation. SHA-256 cannot be parallelized, so the blocks are hashed in order."""
    for conv_id, blocks in groupby(iter_rows(batches), itemgetter(0)):
        digest = hashlib.sha256()
        separator = b""
        audits = []
        totals = [0] * len(COUNT_COLUMNS)
        for _, transcript, audit, *counts in blocks:
            audits.append(audit)
            totals = list(map(sum, zip(totals, counts)))
            if transcript:
                digest.update(separator + transcript.encode())
                separator = b"\n"
        yield conv_id, *totals, "".join(audits), digest.hexdigest()
