"""Repair chat transcripts so that user and assistant turns alternate after an optional system turn.

Edits are computed from roles and hashes only, and the text is joined back at the end. Rows are deduplicated,
range-partitioned and split into sections of bounded size, so even a conversation that makes up a third of the table is
aligned across many tasks. Boundary states between its sections are resolved from a few transition costs per section.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    lag,
    left,
    length,
    lit,
    regexp_count,
    repeat,
    right,
    rpad,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    upper,
    when,
    zeroifnull,
)

from provendor.llm.batches import Batches
from provendor.llm.turn_alignment import DROPPED, END, START, align, crossings, route
from provendor.operators.ranking import sort_into_range_partitions, with_row_number
from provendor.sources.scratch import scratch_scope, stage

_WHITESPACE = " \t\n\v\f\r"
_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"before": pa.string(), "after": pa.string(), "cost": pa.int64()})
)
_STEPS_TYPE = pa.list_(
    pa.struct({"edit": pa.string(), "initial": pa.string(), "source": pa.int32()})
)
_ALIGNMENT_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": _STEPS_TYPE}
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired conversations and a report of the issues found in each.

    ``turns`` has ``conv_id``, a zero-based ``turn``, ``role``, ``text``, the ``edit`` that produced the row (K, R or I)
    and its ``source_turn``. ``report`` has one row per conversation, with counts of ``gaps`` in the turn numbers,
    ``blank``, ``duplicate`` and ``truncated`` rows, and ``illegal`` role transitions, plus the edit ``cost`` and the
    ``audit`` string.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    conversations: DataFrame, section_size: int = 4096
) -> RepairResult:
    """Apply minimum-cost edits to a table of ``conv_id``, ``turn``, ``role`` and ``text``; see ``turn_alignment``.

    Each row is flagged with the first issue that applies: blank if it contains only whitespace, duplicate if its role
    and text appeared earlier, or truncated if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are
    always deleted. Roles are identified by their first letter. Inserted turns have empty text.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as an empty string,
    and rows with a null ``conv_id`` form one conversation. Text is never truncated, extra columns are ignored, and
    empty input returns empty results. ``section_size`` limits the rows aligned per call and does not affect the output.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    # Wrap the ID in a struct to make the join key null-safe.
    input_turns = conversations.select(
        struct("conv_id").alias("conv"), col("turn").cast("long"), role, text
    )
    input_turns = input_turns.withColumn("content", unhex(sha2("text", 256)))
    with scratch_scope() as scratch:
        flagged_turns = _flag_and_index_turns(input_turns)
        sections = stage(
            _align_sections(stage(_build_sections(flagged_turns, section_size)))
        )
        return RepairResult(
            scratch.keep(_build_repaired_turns(sections, input_turns)),
            scratch.keep(_build_audit_report(sections)),
        )


def audit_conversations(
    conversations: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return the ``repair_conversations`` report plus ``repaired_sha256``, a hash of the repaired ``role:text`` lines.

    A ``conv_id`` in ``expected`` that has no rows is still reported, with zero counts, an empty audit string and the
    hash of empty input.
    """
    result = repair_conversations(conversations)
    report_dfs = [result.report, hash_transcripts(result.turns)]
    if expected is not None:
        report_dfs.append(expected.select("conv_id").distinct())
    joined, *other_dfs = (
        df.withColumn("conv_id", struct("conv_id")) for df in report_dfs
    )
    for other_df in other_dfs:
        joined = joined.join(other_df, "conv_id", "full")
    defaults = {
        **dict.fromkeys(_COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return joined.select("conv_id.conv_id", *defaults).fillna(defaults)


def hash_transcripts(turns: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each repaired conversation incrementally, without collecting its lines in memory."""
    lines = turns.select(
        "conv_id", "turn", concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    schema = turns.select("conv_id", lit("").alias("repaired_sha256")).schema
    return (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
        .mapInArrow(_hash_transcript_batches, schema)
    )


def _flag_and_index_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and drop their text, adding ``copies``, the first copy's ``fault`` and row number ``place``."""
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    text_issue = (
        when(last_char == "", "blank")
        .when(~last_char.isin(".", "!", "?"), "truncated")
        .otherwise("none")
    )
    sort_key = struct("conv", "turn", "role").alias("slot")
    dedup_keys = ["conv", "role", "content"]
    distinct_turns = stage(
        turns.groupBy(*dedup_keys, "turn", text_issue.alias("flaw")).agg(
            F.count("*").alias("copies")
        )
    )
    first_seen = distinct_turns.groupBy(*dedup_keys).agg(
        F.min(struct("turn")).alias("first"), F.count("*").alias("times")
    )
    # The sort only needs the text as a tiebreaker for rows with the same turn and role.
    tied_keys = stage(distinct_turns.groupBy(sort_key).count().filter("count > 1"))
    tiebreakers = (
        turns.select(sort_key, "content", "text")
        .join(tied_keys, "slot", "semi")
        .distinct()
    )
    with_first_seen = distinct_turns.join(
        stage(first_seen.filter("times > 1")), dedup_keys, "left"
    ).select("*", sort_key)
    is_duplicate = (col("flaw") != "blank") & (struct("turn") > col("first"))
    issue = when(is_duplicate, "duplicate").otherwise(col("flaw")).alias("fault")
    flagged_turns = with_first_seen.join(
        tiebreakers, ["slot", "content"], "left"
    ).select(*dedup_keys, "turn", "text", "copies", issue)
    return with_row_number(
        sort_into_range_partitions(flagged_turns, "conv", "turn", "role", "text")
    ).drop("text")


def _build_sections(flagged_turns: DataFrame, size: int) -> DataFrame:
    """Group each conversation's turns into ranges of ``size`` row numbers, with a role pattern and issue counts."""
    issue = col("fault")
    copies = col("copies")
    first_letter = left("role", lit(1))
    role_initial = when(first_letter.isin("s", "u", "a"), first_letter).otherwise("x")
    symbol = (
        when(issue == "none", role_initial)
        .when(issue == "truncated", upper(role_initial))
        .otherwise(DROPPED)
    )
    turn_struct = struct(
        "place",
        rpad(symbol, copies.cast("int"), DROPPED).alias("letters"),
        repeat(role_initial, copies.cast("int")).alias("initials"),
        when(symbol != DROPPED, struct("turn", "role", "content")).alias("usable"),
        "turn",
    )
    sections = flagged_turns.groupBy(
        "conv", expr(f"place div {size}").alias("section")
    ).agg(
        sort_array(collect_list(turn_struct)).alias("rows"),
        bool_or((col("place") % size).isin(0, size - 1)).alias("at_border"),
        F.sum(when(issue == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(
            when(issue == "blank", 0)
            .when(issue == "duplicate", copies)
            .otherwise(copies - 1)
        ).alias("duplicate"),
        count_if(issue == "truncated").alias("truncated"),
    )
    derived_columns = {
        "pattern": array_join("rows.letters", ""),
        "initials": array_join("rows.initials", ""),
        "usable": array_compact("rows.usable"),
        "numbers": array_distinct(array_compact("rows.turn")),
    }
    return sections.withColumns(derived_columns).drop("rows")


def _align_sections(sections: DataFrame) -> DataFrame:
    """Add ``cost``, ``audit`` and ``steps``. A section that touches no range boundary is a complete conversation."""

    @arrow_udf("array<struct<before string, after string, cost long>>")
    def compute_transitions(patterns: pa.Array) -> pa.Array:
        return pa.array(map(crossings, patterns.to_pylist()), _TRANSITIONS_TYPE)

    @arrow_udf("array<string>")
    def resolve_states(conversations: pa.Array) -> pa.Array:
        paths = (
            route(
                [tuple(transition.values()) for transition in section]
                for section in conv
            )
            for conv in conversations.to_pylist()
        )
        return pa.array([[START, *path] for path in paths], pa.list_(pa.string()))

    @arrow_udf(
        "cost long, audit string, steps array<struct<edit string, initial string, source int>>"
    )
    def compute_alignments(
        patterns: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        inputs = list(
            zip(
                patterns.to_pylist(),
                start_states.to_pylist(),
                end_states.to_pylist(),
                strict=True,
            )
        )
        alignments = {args: _align_pattern(*args) for args in set(inputs)}
        return pa.array(map(alignments.get, inputs), _ALIGNMENT_TYPE)

    def get_boundary_states(summary: Column, index: Column) -> Column:
        return struct(
            summary.section,
            get("states", index).alias("before"),
            get("states", index + 1).alias("after"),
        )

    summaries = sections.filter("at_border").withColumn(
        "ways", compute_transitions("pattern")
    )
    conv_summaries = summaries.groupBy("conv").agg(
        sort_array(collect_list(struct("section", "ways"))).alias("parts")
    )
    boundary_states = conv_summaries.withColumn(
        "states", resolve_states("parts.ways")
    ).select("conv", inline(transform("parts", get_boundary_states)))
    alignment = compute_alignments(
        "pattern", coalesce("before", lit(START)), coalesce("after", lit(END))
    )
    aligned = sections.join(boundary_states, ["conv", "section"], "left").withColumn(
        "outcome", alignment
    )
    return aligned.select(*sections.columns, "outcome.*")


def _align_pattern(
    pattern: str, start_state: str, end_state: str
) -> tuple[int, str, list[tuple[str, str, int | None]]]:
    """Return the cost, the audit string and one (edit, role initial, usable row index) step per repaired turn."""
    cost, audit, roles = align(pattern, start_state, end_state)
    symbols = iter(pattern)
    role_initials = iter(roles)
    source_indices = count()
    steps = []
    for edit in audit:
        source_index = (
            None if edit == "I" or next(symbols) == DROPPED else next(source_indices)
        )
        if edit != "D":
            steps.append((edit, next(role_initials), source_index))
    return cost, audit, steps


def _build_repaired_turns(sections: DataFrame, input_turns: DataFrame) -> DataFrame:
    def build_turn(step: Column, turn_number: Column) -> Column:
        source = get("usable", step.source)
        role = (
            when(step.edit == "K", source.role)
            .when(step.initial == "u", "user")
            .otherwise("assistant")
        )
        turn_number += col("offset")
        # Inserted turns have no text to look up. Salt their join key with the turn number to avoid skew.
        content_key = coalesce(
            source.content, turn_number.cast("string").cast("binary")
        ).alias("content")
        return struct(
            turn_number.alias("turn"),
            role.alias("role"),
            step.edit,
            source.turn.alias("source_turn"),
            content_key,
        )

    offset = F.sum(F.size("steps")).over(
        Window.partitionBy("conv").orderBy("section")
    ) - F.size("steps")
    turns = sections.withColumn("offset", offset).select(
        "conv", inline(transform("steps", build_turn))
    )
    text_lookup = input_turns.groupBy("conv", "content").agg(
        any_value("text").alias("text")
    )
    turns_with_text = turns.join(text_lookup, ["conv", "content"], "left")
    text = coalesce("text", lit("")).alias("text")
    return turns_with_text.select(
        "conv.conv_id", "turn", "role", text, "edit", "source_turn"
    )


def _build_audit_report(sections: DataFrame) -> DataFrame:
    min_turn = array_min("numbers")
    max_turn = array_max("numbers")
    overlaps_previous = (
        lag(max_turn).over(Window.partitionBy("conv").orderBy("section")) == min_turn
    )
    with_counts = sections.withColumn(
        "new_numbers", F.size("numbers") - when(overlaps_previous, 1).otherwise(0)
    )
    turn_span = F.max(max_turn).cast("decimal(20, 0)") - F.min(min_turn) + 1
    totals = with_counts.groupBy("conv").agg(
        zeroifnull(turn_span - F.sum("new_numbers")).try_cast("long").alias("gaps"),
        *(
            F.sum(name).alias(name)
            for name in ("blank", "duplicate", "truncated", "cost")
        ),
        sort_array(collect_list(struct("section", "initials", "audit"))).alias("parts"),
    )
    role_initials = array_join("parts.initials", "")
    illegal_count = (
        length(role_initials) - 1 - regexp_count(role_initials, lit("[sa](?=u)|u(?=a)"))
    )
    report = totals.withColumns(
        {"illegal": illegal_count.cast("long"), "audit": array_join("parts.audit", "")}
    )
    return report.select("conv.conv_id", *_COUNT_COLUMNS, "audit")


def _hash_transcript_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Hash each conversation, carrying over the last one in a batch because it may continue in the next batch."""
    conv_ids, hashers = None, []

    def build_digest_batch(size: int) -> pa.RecordBatch:
        digests = pa.array(
            [hasher.hexdigest() for hasher in hashers[:size]], pa.string()
        )
        return pa.record_batch({"conv_id": conv_ids[:size], "repaired_sha256": digests})

    for batch in filter(len, batches):
        first_turn_mask = batch["turn"].to_numpy() == 0
        conv_ids = pa.concat_arrays(
            [*([conv_ids] if hashers else []), batch["conv_id"].filter(first_turn_mask)]
        )
        for is_first, line in zip(
            first_turn_mask.tolist(), batch["line"].to_pylist(), strict=True
        ):
            if is_first:
                hashers.append(hashlib.sha256(line))
            else:
                hashers[-1].update(b"\n" + line)
        yield build_digest_batch(len(hashers) - 1)
        conv_ids, hashers = conv_ids[-1:], hashers[-1:]
    if hashers:
        yield build_digest_batch(1)
