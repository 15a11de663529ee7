"""Streaming jobs over the manual edit log, whose events may be late or duplicated."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)

from puzzleshelf.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    utc_hour,
)
from puzzleshelf.operators.reshape import alias_columns, record, union_with_label
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans.edits import DELETE, timestamped_deletion, timestamped_value
from puzzleshelf.sources.changelog import LoggedTable
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.streaming.jobs import LoggedStreamJob

LATE_AFTER_SECONDS = HOUR
SESSION_GAP_SECONDS = 30 * MINUTE

_SLOT_KEY = ("editor_id", "slot")


def _gap_exceeds(start: Column | str, end: Column | str, seconds: int) -> Column:
    return unix_micros(end) - unix_micros(start) > seconds * MICROS_PER_SECOND


class HourlyEdits(LoggedStreamJob):
    """Count edits, deletes, late edits and distinct puzzles by the UTC hour of the edit."""

    HOURS = LoggedTable(
        "hours",
        "hour_start timestamp, n_edits bigint, n_deletes bigint, n_puzzles bigint, n_late bigint",
        ("hour_start",),
    )

    def prepare(self, source: DataFrame) -> DataFrame:
        # Explode each edit into one row keyed by edit ID and one by puzzle ID, so that a single
        # deduplication removes both redelivered edits and repeated puzzles.
        dedup_keys = array(
            record(is_edit=lit(True), id="edit_id"),
            record(is_edit=lit(False), id="puzzle_id"),
        )
        is_edit = col("is_edit")
        return (
            source.select(
                inline(dedup_keys),
                *alias_columns(
                    hour_start=utc_hour("edited_at"),
                    is_delete=col("edit_kind") == DELETE,
                    is_late=_gap_exceeds("edited_at", "synced_at", LATE_AFTER_SECONDS),
                ),
            )
            .dropDuplicates(["hour_start", "is_edit", "id"])
            .groupBy("hour_start")
            .agg(
                *alias_columns(
                    n_edits=count_if(is_edit),
                    n_deletes=count_if(is_edit & col("is_delete")),
                    n_puzzles=count_if(~is_edit),
                    n_late=count_if(is_edit & col("is_late")),
                )
            )
        )

    def changes(self, batch: DataFrame) -> Mapping[LoggedTable, DataFrame]:
        return {self.HOURS: batch}

    def result(self) -> DataFrame:
        return self.log.read(self.HOURS)


class LiveCategoryCounts(LoggedStreamJob):
    """Incrementally maintain row counts per category as edits move or delete stored puzzles.

    The state holds the latest deletion flag and category per edited puzzle. Each batch decrements
    an edited puzzle's old category and increments its new one, avoiding a full recount. Only the
    first batch scans the stored puzzles; it persists their categories for later lookups.
    """

    _DATED = "edited_at: timestamp, edit_id: bigint"
    STORED = LoggedTable(
        "stored", "puzzle_id bigint, super_category string", filed_by="puzzle_id"
    )
    STATES = LoggedTable(
        "puzzle_states",
        f"puzzle_id bigint, deletion struct<{_DATED}, value: boolean>, "
        f"category struct<{_DATED}, value: string>",
        ("puzzle_id",),
        filed_by="puzzle_id",
    )
    COUNTS = LoggedTable(
        "category_counts",
        "super_category string, n_stored bigint, n_live bigint, n_moved_in bigint",
        ("super_category",),
    )

    def __init__(self, spark: SparkSession, root: str, puzzles: DataFrame):
        super().__init__(spark, root)
        self._stored = puzzles.select("puzzle_id", "super_category")

    def prepare(self, source: DataFrame) -> DataFrame:
        state_cols = alias_columns(
            deletion=timestamped_deletion(),
            category=timestamped_value("super_category"),
        )
        return source.select("puzzle_id", *state_cols).where(isnotnull("deletion"))

    def changes(self, batch: DataFrame) -> Mapping[LoggedTable, DataFrame]:
        state_cols = ("deletion", "category")
        latest = self.settled(
            batch.groupBy("puzzle_id").agg(*(F.max(c).alias(c) for c in state_cols))
        )
        edited_ids = latest.select("puzzle_id")
        initial_load = self._stored.limit(0) if self.log.next_batch() else self._stored
        matched = latest.join(
            self.log.read(self.STORED, edited_ids).unionByName(initial_load),
            "puzzle_id",
        )
        old_states = self.log.read(self.STATES, edited_ids)
        transitions = matched.join(
            old_states.select("puzzle_id", struct(*state_cols).alias("before")),
            "puzzle_id",
            "left",
        ).withColumn(
            "after", record(**{c: greatest(c, f"before.{c}") for c in state_cols})
        )

        def build_delta(state_col: str, sign: int) -> Column:
            category = coalesce(f"{state_col}.category.value", "super_category")
            n_live = when(col(f"{state_col}.deletion.value"), 0).otherwise(sign)
            n_moved_in = when(category == col("super_category"), 0).otherwise(n_live)
            return record(
                super_category=category,
                n_stored=lit(0),
                n_live=n_live,
                n_moved_in=n_moved_in,
            )

        counts = (
            transitions.select(
                inline(array(build_delta("before", -1), build_delta("after", 1)))
            )
            .unionByName(self._counts())
            .groupBy("super_category")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_stored", "n_live", "n_moved_in")
                )
            )
        )
        new_states = transitions.select("puzzle_id", "after.*")
        return {self.STORED: initial_load, self.STATES: new_states, self.COUNTS: counts}

    def _counts(self) -> DataFrame:
        if self.log.next_batch() > 0:
            return self.log.read(self.COUNTS)
        return self._stored.groupBy("super_category").agg(
            *alias_columns(
                n_stored=count("*"), n_live=count("*"), n_moved_in=lit(0).cast("bigint")
            )
        )

    def result(self) -> DataFrame:
        return self._counts().where("n_stored > 0 OR n_live > 0")


class EditSessions(LoggedStreamJob):
    """Sessionize each editor's edits. A late edit may extend or merge existing sessions.

    Time is bucketed into slots the length of the session gap, so an editor's edits within one
    slot always share a session. Sessions are built by merging slots, at most 48 per editor per
    day. Spark's session window would instead process all of an editor's edits in one task.
    """

    _SPAN = "editor_id bigint, first_edit_at timestamp, last_edit_at timestamp, n_edits bigint"
    VISITS = LoggedTable(
        "visits", f"{_SPAN}, slot bigint, puzzle_id bigint", filed_by="slot"
    )
    SESSIONS = LoggedTable(
        "sessions",
        f"{_SPAN}, n_puzzles bigint",
        ("editor_id", "first_edit_at"),
        filed_by="editor_id",
    )

    def prepare(self, source: DataFrame) -> DataFrame:
        with_editor = source.where(isnotnull("editor_id"))
        return with_editor.select(
            "edit_id", "editor_id", "puzzle_id", "edited_at"
        ).dropDuplicates(["edit_id"])

    def changes(self, batch: DataFrame) -> Mapping[LoggedTable, DataFrame]:
        visits = self.settled(
            batch.groupBy(
                "editor_id", _slot("edited_at").alias("slot"), "puzzle_id"
            ).agg(
                F.min("edited_at").alias("first_edit_at"),
                F.max("edited_at").alias("last_edit_at"),
                count("*").alias("n_edits"),
            )
        )
        existing = self.log.read(
            self.SESSIONS, matching=visits.select("editor_id").distinct()
        )
        spans = materialize(
            _get_changed_session_spans(
                _find_adjacent_sessions(existing, visits), visits
            )
        )
        session_key = ["editor_id", "session_start"]
        changed_sessions = spans.groupBy(*session_key).agg(*_span_aggregates())

        slots = changed_sessions.select(*session_key, _explode_span_slots())
        stored_visits = self.log.read(
            self.VISITS, matching=slots.select("slot").distinct()
        )
        puzzle_counts = (
            lookup(
                visits.unionByName(stored_visits),
                slots,
                _SLOT_KEY,
                spread_by=["puzzle_id"],
            )
            .groupBy(*session_key)
            .agg(count_distinct("puzzle_id").alias("n_puzzles"))
        )
        superseded = spans.where("age = 'stored' AND first_edit_at <> session_start")
        upserts = changed_sessions.join(puzzle_counts, session_key).drop(
            "session_start"
        )
        session_changes = self.SESSIONS.with_deletions(upserts, superseded)
        return {self.VISITS: visits, self.SESSIONS: session_changes}

    def result(self) -> DataFrame:
        return self.log.read(self.SESSIONS)


def _slot(timestamp_col: str) -> Column:
    return period_index(timestamp_col, SESSION_GAP_SECONDS)


def _explode_span_slots(margin: int = 0) -> Column:
    first = _slot("first_edit_at") - margin
    last = _slot("last_edit_at") + margin
    return explode(sequence(first, last)).alias("slot")


def _find_adjacent_sessions(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    """Return stored sessions in or adjacent to a slot with new edits; no others can be affected."""
    session_slots = sessions.select("*", _explode_span_slots(margin=1))
    visited_slots = visits.select(*_SLOT_KEY).distinct()
    return (
        session_slots.join(visited_slots, list(_SLOT_KEY), "semi")
        .drop("slot")
        .distinct()
    )


def _span_aggregates() -> list[Column]:
    return alias_columns(
        first_edit_at=F.min("first_edit_at"),
        last_edit_at=F.max("last_edit_at"),
        n_edits=F.sum("n_edits"),
    )


def _get_changed_session_spans(sessions: DataFrame, visits: DataFrame) -> DataFrame:
    """Return new spans and the stored sessions they merge with, each with its ``session_start``."""
    new_spans = visits.groupBy(*_SLOT_KEY).agg(*_span_aggregates()).drop("slot")
    editor_window = Window.partitionBy("editor_id").orderBy("first_edit_at", "age")
    prev_end = F.max("last_edit_at").over(
        editor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = prev_end.isNull() | _gap_exceeds(
        prev_end, "first_edit_at", SESSION_GAP_SECONDS
    )
    session_window = Window.partitionBy("editor_id", "session_start")
    return (
        union_with_label(
            {"new": new_spans, "stored": sessions.select(*new_spans.columns)}, "age"
        )
        .withColumn("opening", when(starts_session, col("first_edit_at")))
        .withColumn("session_start", F.max("opening").over(editor_window))
        .withColumn("is_changed", bool_or(col("age") == "new").over(session_window))
        .where("is_changed")
    )
