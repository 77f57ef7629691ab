"""Tests for conversation repair against a brute-force search of edit scripts. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from provendor.llm import queries, turn_alignment
from provendor.llm.conversations import audit_conversations, repair_conversations
from provendor.llm.turn_alignment import align
from tests.llm.support import generate_text
from tests.support.executors import simulate_executor_loss

SCHEMA = "conv_id long, turn long, role string, text string"
ROLE_NAMES = {"u": "user", "a": "assistant"}


def enumerate_edit_scripts(pattern, roles="", insertions=0):
    """Yield every edit script that produces a valid role sequence, with at most two consecutive insertions."""
    if not re.fullmatch("s?(ua)*u?", roles):
        return
    if not pattern and re.fullmatch("(s?(ua)+)?", roles):
        yield 0, "", roles
    transitions = [(3, "I", pattern, role) for role in "ua" if insertions < 2]
    if pattern:
        transitions.append((4, "D", pattern[1:], ""))
    if pattern and pattern[0] != "-":
        penalty = 3 * pattern[0].isupper()
        transitions += [
            (penalty, "K", pattern[1:], pattern[0].lower()),
            *((penalty + 3, "R", pattern[1:], r) for r in "ua"),
        ]
    for cost, edit, suffix, role in transitions:
        for suffix_cost, script, final_roles in enumerate_edit_scripts(
            suffix, roles + role, (insertions + 1) * (edit == "I")
        ):
            yield cost + suffix_cost, edit + script, final_roles


def find_best_edit_script(pattern):
    """Return the minimum of ``enumerate_edit_scripts``, using backward dynamic programming to handle long patterns."""

    @cache
    def solve_suffix(index, prev_role, insertions):
        allowed_roles = {"": "su", "s": "u", "u": "a", "a": "u"}[prev_role]
        transitions = (
            [(3, "I", allowed_roles[-1], index, insertions + 1)]
            if insertions < 2
            else []
        )
        if index < len(pattern):
            role_code = pattern[index].lower()
            penalty = 3 * pattern[index].isupper()
            transitions.append((4, "D", "", index + 1, 0))
            transitions += [(penalty + 3, "R", allowed_roles[-1], index + 1, 0)] * (
                role_code != "-"
            )
            transitions += [(penalty, "K", role_code, index + 1, 0)] * (
                role_code in allowed_roles
            )
        candidates = [
            (0 if index == len(pattern) and prev_role in ("", "a") else 10**9, "", "")
        ]
        for cost, edit, role, next_index, next_insertions in transitions:
            suffix_cost, script, roles = solve_suffix(
                next_index, role or prev_role, next_insertions
            )
            candidates.append((cost + suffix_cost, edit + script, role + roles))
        return min(candidates)

    for index, prev_role in product(reversed(range(len(pattern))), ["", *"sua"]):
        solve_suffix(index, prev_role, 0)
    return solve_suffix(0, "", 0)


def reference_repair(rows):
    """Compute the expected report and repaired turns for each conversation."""
    conversations, repairs = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        messages, defects = [row[2:] for row in sorted(conv_rows)], []
        for index, (role, text) in enumerate(messages):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            defects.append(
                "b"
                if not last_char
                else (
                    "d"
                    if (role, text) in messages[:index]
                    else "" if last_char in ".!?" else "t"
                )
            )
        role_codes = [
            role[0] if role[:1] in ("s", "u", "a") else "x" for role, _ in messages
        ]
        symbols = (
            {"": code, "t": code.upper()}.get(defect, "-")
            for code, defect in zip(role_codes, defects)
        )
        cost, script, roles = find_best_edit_script("".join(symbols))
        message_iter = iter(messages)
        role_iter = iter(roles)
        turns = []
        for edit in script:
            role, text = ("", "") if edit == "I" else next(message_iter)
            if edit != "D":
                role_code = next(role_iter)
                turns.append((role if edit == "K" else ROLE_NAMES[role_code], text))
        turn_numbers = {row[1] for row in conv_rows if row[0]}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)
        )
        repairs[conv_id] = (
            gaps,
            *map(defects.count, "bdt"),
            invalid_transitions,
            cost,
            script,
        ), turns
    return repairs


def reference_audits(rows):
    return {
        conv_id: (
            *report,
            hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
        )
        for conv_id, (report, turns) in reference_repair(rows).items()
    }


def make_noisy_rows(seed, sizes):
    rng, rows = random.Random(seed), []
    for conv_id, size in zip([None, *range(len(sizes))], sizes):
        for turn in range(size):
            role = rng.choice(
                [ROLE_NAMES["ua"[turn % 2]]] * 7
                + ["user", "system", "tool", "usher", "User", "", None]
            )
            text = rng.choice(
                [f"Turn {turn}é."] * 6
                + ["Again!", "Why? \n", f"cut {turn}", ".\xa0", " \t", "", None]
            )
            turn_number = rng.choice([turn] * 8 + [None, turn - 1, 3 * turn])
            rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2, 3])
    return rng.sample(rows, len(rows))


def test_align_finds_minimum_cost_script_for_short_patterns():
    for pattern in (
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaxSUA-", repeat=size)
    ):
        assert align(pattern) == (
            min(enumerate_edit_scripts(pattern))
            if len(pattern) < 3
            else find_best_edit_script(pattern)
        )


@pytest.mark.parametrize("piece_turns", [1, 5, 24, 1000])
def test_long_pattern_alignment_is_independent_of_chunk_size(monkeypatch, piece_turns):
    monkeypatch.setattr(turn_alignment, "_PIECE_TURNS", piece_turns)
    rng = random.Random(piece_turns)
    for size in range(5, 60):
        pattern = "".join(
            rng.choice([role_code] * (size % 9) + list("suaxSUA-"))
            for role_code in ("ua" * size)[:size]
        )
        assert align(pattern) == find_best_edit_script(pattern)


def test_align_matches_hand_computed_examples():
    assert align("suaua") == (0, "KKKKK", "suaua")
    assert align("uu") == (3, "KR", "ua")
    assert align("a") == (3, "IK", "ua")
    assert align("s") == (4, "D", "")
    assert align("u-ua") == (7, "KDIKK", "uaua")
    assert align("uaU") == (4, "KKD", "ua")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("section_size", [1, 7, 4096])
def test_repaired_turns_and_reports_match_reference(spark, section_size):
    rows = make_noisy_rows(section_size, [4, 300, *[1, 2, 3, 5, 8, 13] * 8])
    rows += [(900, 0, "user", generate_text(1, 50_000)), (901, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["conv", "content", "place"], lit(1))
    )
    result = repair_conversations(df, section_size)
    expected = reference_repair(rows)
    simulate_executor_loss(spark)
    assert {row[0]: row[1:] for row in result.report.collect()} == {
        conv_id: repair[0] for conv_id, repair in expected.items()
    }
    turns = {
        (row.conv_id, row.turn): (row.role, row.text) for row in result.turns.collect()
    }
    assert turns == {
        (conv_id, index): turn
        for conv_id, repair in expected.items()
        for index, turn in enumerate(repair[1])
    }


def test_audit_digests_span_batches_and_include_empty_conversations(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rows = make_noisy_rows(2, [3, 40, 1, 2, 6, 9])
    expected_ids = spark.createDataFrame([(0,), (77,), (77,)], "conv_id long")
    audits = audit_conversations(spark.createDataFrame(rows, SCHEMA), expected_ids)
    actual = {row[0]: row[1:] for row in audits.collect()}
    assert actual == reference_audits(rows) | {
        77: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    }


def test_repaired_sample_conversations_have_alternating_roles(spark, small_dir):
    role_sequences = defaultdict(str)
    for row in sorted(queries.repaired_conversations(spark, small_dir).collect()):
        role_sequences[row.conv_id] += row.role[0]
        assert (row.edit == "I") == (row.text == "") == (row.source_turn is None)
    assert role_sequences and all(
        re.fullmatch("s?(ua)+", roles) for roles in role_sequences.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
