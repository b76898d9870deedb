"""Repair conversations so that user and assistant alternate after an optional system turn, ending with the assistant.

Each row has at most one fault, the first that applies: blank, duplicate (same role and text as an earlier row), or
truncated (does not end in `.`, `!` or `?`). Keeping a row costs 0, relabelling its role 2, deleting it 3 and inserting
an empty turn 2. Blank and duplicate rows must be deleted, and retaining a truncated row costs 1 more. The audit string
encodes the minimum-cost edit sequence as the letters K, R, D and I; ties go to the first audit in ASCII order.

A conversation that is too long for one task is split into segments, numbered by the `stretch` column. Each segment
reports its cost and audit rank for every pair of entry and exit states. These small matrices determine the states at
the segment boundaries, so segmentation does not affect the result.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    length,
    lit,
    posexplode,
    regexp_count,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
)

from spotgauge.functions.numeric import coalesce_zero
from spotgauge.llm import audit_paths
from spotgauge.llm.audit_paths import CLOSED, EMPTY, STATES, EditGraph
from spotgauge.operators.cuts import IS_SLICED, SLICE
from spotgauge.operators.series import Series
from spotgauge.operators.skew import LookupTable, materialize_for_broadcast
from spotgauge.shipping import ship_package
from spotgauge.sources.scratch import materialize

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_WHITE_SPACE = " \t\n\v\f\r"
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
# Approximate number of symbols solved in one edit graph.
_SYMBOLS_PER_BATCH = 1 << 14
_SEGMENT_KEY = ["conversation", "stretch"]
_SOLUTION_SCHEMA = (
    "audit string, cost long, steps array<struct<row: long, role: string>>"
)


@dataclass(frozen=True)
class ConversationRepair:
    """Conversation repair results, as one row per segment with its `rows`, `audit` and repaired `turns`."""

    stretches: DataFrame

    @classmethod
    def of(cls, conversations: DataFrame) -> Self:
        """Repair conversations given as `conv_id`, `turn`, `role` and `text`; other columns are ignored.

        A null role or text is treated as empty. Rows are ordered by `turn` (nulls first), then by role and text, so a
        repeated row is a duplicate. Rows with a null `conv_id` form one conversation. Roles are identified by their
        first letter. Texts are compared in full, and empty input gives empty results.
        """
        ship_package(conversations.sparkSession)
        rows = conversations.select(
            struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
            col("turn").cast("long"),
            *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
        ).withColumn("opening", substring("text", 1, 32))
        series = Series.plan(rows, ["conversation"], ["turn", "role", "opening"])
        if not series.is_cut:
            return cls(_repair_unsegmented(series.place(rows)))
        partitioned = series.place(rows).withColumnRenamed(SLICE, "stretch")
        return cls(
            _repair_unsegmented(partitioned.where(~col(IS_SLICED))).union(
                _repair_segmented(materialize(partitioned.where(IS_SLICED)))
            )
        )

    def turns(self) -> DataFrame:
        """Return repaired rows: `conv_id`, `turn` renumbered from 0, `role`, `text`, `old_turn` (null if inserted)."""
        preceding_window = (
            Window.partitionBy("conversation")
            .orderBy("stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sizes = self.stretches.where("NOT is_whole").select(
            *_SEGMENT_KEY, size("turns").alias("size")
        )
        offsets = materialize_for_broadcast(
            sizes.select(
                *_SEGMENT_KEY, F.sum("size").over(preceding_window).alias("offset")
            )
        )
        turns = self.stretches.join(offsets, _SEGMENT_KEY, "left").select(
            "conversation", "offset", posexplode("turns")
        )
        return turns.select(
            "conversation.conv_id",
            (coalesce_zero("offset") + col("pos")).alias("turn"),
            "col.*",
        )

    def report(self) -> DataFrame:
        """Return one row per conversation: `conv_id`, its issue counts, `cost`, `audit` and `repaired_sha256`.

        `gaps` counts the turn numbers missing between the first and last turn (null if that overflows a long). Each
        `FAULTS` column counts the rows with that fault, and `illegal` counts role transitions other than system-user,
        user-assistant and assistant-user. The digest is computed over the repaired turns as `role:text` lines.
        """
        turn_numbers = col("rows")["turn"]
        faults = col("rows")["fault"]
        segment_stats = self.stretches.select(
            *_SEGMENT_KEY,
            array_min(turn_numbers).alias("first"),
            array_max(turn_numbers).alias("last"),
            size(array_distinct(array_compact(turn_numbers))).alias("numbers"),
            *(
                (size(faults) - size(array_remove(faults, name))).alias(name)
                for name in FAULTS
            ),
            array_join(col("rows")["initial"], "").alias("initials"),
            "cost",
            "audit",
            when(col("is_whole"), sha2(_transcript(), 256)).alias("digest"),
        )
        previous_last_turn = lag("last").over(
            Window.partitionBy("conversation").orderBy("stretch")
        )
        segment_stats = segment_stats.withColumn(
            "shares_number", previous_last_turn == col("first")
        )

        def concat_segments(name: str) -> Column:
            return array_join(
                sort_array(collect_list(struct("stretch", name)))[name], ""
            )

        distinct_turn_count = F.sum("numbers") - count_if("shares_number")
        gaps = coalesce_zero(
            F.max("last").cast("decimal(20)") - F.min("first") + 1 - distinct_turn_count
        ).try_cast("long")
        invalid_transitions = (
            length(concat_segments("initials"))
            - 1
            - regexp_count(concat_segments("initials"), lit(_VALID_TRANSITION_PATTERN))
        )
        totals = segment_stats.groupBy("conversation").agg(
            gaps.alias("gaps"),
            *(F.sum(name).alias(name) for name in FAULTS),
            invalid_transitions.cast("long").alias("illegal"),
            F.sum("cost").alias("cost"),
            concat_segments("audit").alias("audit"),
            F.max("digest").alias("digest"),
        )
        incremental_digests = broadcast(
            _compute_incremental_digests(self.stretches.where("NOT is_whole"))
        )
        digest = coalesce("digest", "streamed_digest").alias("repaired_sha256")
        return totals.join(incremental_digests, "conversation", "left").select(
            "conversation.*", *totals.columns[1:-1], digest
        )


def _collect_segments(
    rows: DataFrame, keys: list[str], is_in_earlier_segment: Column
) -> DataFrame:
    """Flag faults and aggregate to one row per segment, with its sorted `rows` and their `symbols`."""
    trimmed = rtrim("text", lit(_WHITE_SPACE))
    initial = substring("role", 1, 1)
    fault = col("fault")
    occurrence = row_number().over(
        Window.partitionBy(*keys, "role", "text").orderBy("turn")
    )
    first_fault = (
        when(trimmed == "", BLANK)
        .when((col("copy") > 1) | is_in_earlier_segment, DUPLICATE)
        .when(
            ~(trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")),
            TRUNCATED,
        )
    )
    symbol = when(fault.isNull(), col("initial")).when(
        fault == TRUNCATED, upper("initial")
    )
    row = struct(
        "turn",
        "role",
        "text",
        "copy",
        fault,
        "initial",
        symbol.otherwise(audit_paths.FORCED_DELETE).alias("sign"),
    )
    return (
        rows.withColumn("copy", occurrence)
        .withColumns(
            {
                "fault": first_fault,
                "initial": when(initial.isin(*"sua"), initial).otherwise("x"),
            }
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(row)).alias("rows"))
        .withColumn("symbols", array_join(col("rows")["sign"], ""))
    )


def _repair_unsegmented(rows: DataFrame) -> DataFrame:
    # Group by all existing partitioning columns to avoid another shuffle.
    keys = [name for name in (*_SEGMENT_KEY, IS_SLICED) if name in rows.columns]
    segment_columns = {
        "stretch": lit(0),
        "entry": lit(EMPTY),
        "exit": lit(CLOSED),
        "is_whole": lit(True),
    }
    return _apply_edits(
        _collect_segments(rows, keys, lit(False)).withColumns(segment_columns)
    )


def _repair_segmented(rows: DataFrame) -> DataFrame:
    dedup_keys = ["conversation", "role", "text_digest"]
    rows = rows.withColumn("text_digest", unhex(sha2("text", 256)))
    first_segments = LookupTable.of(
        rows.groupBy(*dedup_keys).agg(F.min("stretch").alias("first_stretch")),
        dedup_keys,
    )
    with_first_segment = first_segments.attach(rows, spread_by="turn")
    segments = materialize(
        _collect_segments(
            with_first_segment, _SEGMENT_KEY, col("first_stretch") < col("stretch")
        )
    )

    def resolve_boundary_states(table: pa.Table) -> pa.Table:
        table = table.sort_by("stretch")
        matrices = (
            np.reshape(table[name].to_pylist(), (-1, len(STATES), len(STATES)))
            for name in ("costs", "ranks")
        )
        states = audit_paths.find_boundary_states(*matrices)
        return (
            table.select(_SEGMENT_KEY)
            .append_column("entry", [states[:-1]])
            .append_column("exit", [states[1:]])
        )

    transitions = arrow_udf(
        _compute_transition_costs, "costs array<double>, ranks array<long>"
    )("symbols").alias("crossings")
    transition_costs = segments.select(*_SEGMENT_KEY, transitions).select(
        *_SEGMENT_KEY, "crossings.*"
    )
    schema = f"{segments.select(*_SEGMENT_KEY).schema.toDDL()}, entry long, exit long"
    boundary_states = materialize_for_broadcast(
        transition_costs.groupBy("conversation").applyInArrow(
            resolve_boundary_states, schema
        )
    )
    return materialize(
        _apply_edits(
            segments.join(boundary_states, _SEGMENT_KEY).withColumn(
                "is_whole", lit(False)
            )
        )
    )


def _compute_transition_costs(symbols: pa.Array) -> pa.Array:
    """Compute each segment's cost and audit rank for every pair of exit and entry states."""
    graphs = (
        EditGraph([segment] * len(STATES), np.array(STATES))
        for segment in symbols.to_pylist()
    )
    return pa.array(
        [
            {"costs": graph.costs.ravel(), "ranks": graph.ranks.ravel()}
            for graph in graphs
        ]
    )


def _solve_segments(symbols: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
    """Return each segment's audit and cost, plus the source row and new role, if any, of each repaired turn."""
    segments = symbols.to_numpy(False)
    entries = entries.to_numpy()
    exits = exits.to_numpy()
    solutions = []
    batch_ids = np.cumsum(list(map(len, segments))) // _SYMBOLS_PER_BATCH
    for batch_indices in np.split(
        np.arange(len(segments)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        graph = EditGraph(segments[batch_indices], exits[batch_indices])
        local_indices = np.arange(len(batch_indices) + 1)
        edits = graph.edits(entries[batch_indices])
        offsets = np.searchsorted(edits.stretch, local_indices).astype(np.int32)
        audits = pa.StringArray.from_buffers(
            len(batch_indices), pa.py_buffer(offsets), pa.py_buffer(edits.letters)
        )
        segment, kind, row, state = (
            column[edits.kind != audit_paths.DELETE] for column in edits
        )
        roles = pa.array(
            np.where(state == audit_paths.ASKED, "assistant", "user"),
            mask=kind == audit_paths.KEEP,
        )
        turns = pa.StructArray.from_arrays(
            [pa.array(row, mask=kind == audit_paths.INSERT), roles], ["row", "role"]
        )
        steps = pa.ListArray.from_arrays(np.searchsorted(segment, local_indices), turns)
        costs = graph.costs[local_indices[:-1], entries[batch_indices]].astype(np.int64)
        solutions.append(
            pa.StructArray.from_arrays(
                [audits, costs, steps], ["audit", "cost", "steps"]
            )
        )
    return pa.concat_arrays(solutions)


def _apply_edits(segments: DataFrame) -> DataFrame:
    """Apply the edits between each segment's `entry` and `exit` states. Python gets the symbols, not the texts."""

    def build_turn(step: Column) -> Column:
        row = get("rows", step["row"].cast("int"))
        role = coalesce(step["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(
            role.alias("role"), text.alias("text"), row["turn"].alias("old_turn")
        )

    solved = segments.withColumn(
        "solution",
        arrow_udf(_solve_segments, _SOLUTION_SCHEMA)("symbols", "entry", "exit"),
    )
    turns = transform("solution.steps", build_turn).alias("turns")
    return solved.select(
        *_SEGMENT_KEY, "is_whole", "rows", "solution.audit", "solution.cost", turns
    )


def _transcript() -> Column:
    return array_join(
        transform("turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])),
        "\n",
    )


def _compute_incremental_digests(segments: DataFrame) -> DataFrame:
    """Hash the few segmented conversations one segment at a time, since partial SHA-256 digests cannot be merged."""
    schema = pa.schema(
        {
            "conversation": pa.struct({"conv_id": pa.int64()}),
            "streamed_digest": pa.string(),
        }
    )

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in zip(batch["conversation"].to_pylist(), batch["transcript"])
        )
        for conversation, group in groupby(parts, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, content in enumerate(
                filter(None, (transcript.as_py() for _, transcript in group))
            ):
                hasher.update(b"\n" + content if index else content)
            yield pa.record_batch([[conversation], [hasher.hexdigest()]], schema=schema)

    transcripts = segments.select(
        *_SEGMENT_KEY, _transcript().cast("binary").alias("transcript")
    )
    sorted_transcripts = transcripts.repartition("conversation").sortWithinPartitions(
        *_SEGMENT_KEY
    )
    return sorted_transcripts.mapInArrow(
        hash_transcripts, "conversation struct<conv_id: long>, streamed_digest string"
    )
