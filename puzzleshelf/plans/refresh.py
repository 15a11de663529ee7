"""Keep the latest valid version of each sheet live, and detect changes between fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from puzzleshelf.functions.json_text import digest
from puzzleshelf.operators.ordering import with_sequence_columns
from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.plans.headers import parse_sheet_records, check_fetches, is_usable
from puzzleshelf.sources.changelog import ChangeLog, LoggedTable
from puzzleshelf.sources.layout import SHEET_SCHEMA
from puzzleshelf.sources.scratch import materialize, short_lived_steps

FETCHES = LoggedTable(
    "fetches",
    "fetch_id bigint, sheet_id bigint, fetched_at timestamp, verdict string, n_records bigint",
    filed_by="sheet_id",
)
RECORDS = LoggedTable(
    "records",
    f"sheet_id bigint, fetch_id bigint, row_no int, {SHEET_SCHEMA}",
    ("sheet_id", "row_no"),
    filed_by="sheet_id",
)


def _summarise_fetch_status(fetches: DataFrame) -> DataFrame:
    sort_keys = ("fetched_at", "fetch_id")
    latest_valid = F.max(when(is_usable(), struct(*sort_keys, "n_records")))
    latest = F.max(struct(*sort_keys, is_usable().alias("is_usable")))
    return fetches.groupBy("sheet_id").agg(
        *alias_columns(
            n_fetches=count("*"),
            n_failed=count_if(~is_usable()),
            live_fetch_id=latest_valid["fetch_id"],
            n_records=latest_valid["n_records"],
            is_stale=~latest["is_usable"],
        )
    )


class LiveSheets:
    """The live version of every sheet, stored under ``root``.

    Each run commits its validation results and records atomically, so readers never see a
    partially updated sheet, and an interrupted run can be safely retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._log = ChangeLog(spark, root)

    def refresh(self, fetches: DataFrame) -> None:
        """Ingest fetches in any order. Already processed fetches are skipped before parsing."""
        existing = self._log.read(
            FETCHES, matching=fetches.select("sheet_id").distinct()
        )
        with short_lived_steps(fetches.sparkSession):
            new_fetches = materialize(
                check_fetches(fetches.join(existing, "fetch_id", "anti"))
            )
            if new_fetches.isEmpty():
                return
            n_records = when(is_usable(), size("records").cast("bigint"))
            verdicts = new_fetches.withColumn("n_records", n_records).select(
                *existing.columns
            )
            live_ids = _summarise_fetch_status(existing.unionByName(verdicts)).select(
                *alias_columns(fetch_id="live_fetch_id")
            )
            replacements = self._replacements(
                new_fetches.join(live_ids, "fetch_id", "semi")
            )
            self._log.commit({FETCHES: verdicts, RECORDS: replacements})

    def _replacements(self, new_live_fetches: DataFrame) -> DataFrame:
        """Return upserts for these fetches' records and deletes for their sheets' other rows."""
        records = parse_sheet_records(new_live_fetches, ["sheet_id", "fetch_id"])
        existing = self._log.read(RECORDS, matching=new_live_fetches.select("sheet_id"))
        return RECORDS.with_deletions(
            records, existing.join(records, list(RECORDS.key), "anti")
        )

    def status(self) -> DataFrame:
        """Return each sheet's fetch counts, its live fetch, and whether a newer fetch failed."""
        return _summarise_fetch_status(self._log.read(FETCHES))

    def failures(self) -> DataFrame:
        """Return the fetches that failed validation, with the reason in ``verdict``."""
        return self._log.read(FETCHES).where(~is_usable()).drop("n_records")

    def records(self) -> DataFrame:
        """Return the records of each sheet's live fetch."""
        return self._log.read(RECORDS)


def compare_with_previous(fetches: DataFrame) -> DataFrame:
    """Count the records added and removed between consecutive valid fetches of each sheet.

    Records are compared as multisets of digests, so order is ignored but duplicates count. Each
    record contributes +1 to its own fetch and -1 to the next; a non-zero sum indicates a change.
    """
    digests = materialize(
        check_fetches(fetches)
        .where(is_usable())
        .select(
            "fetch_id",
            "sheet_id",
            "fetched_at",
            *alias_columns(
                header=digest("names"), records=transform("records", digest)
            ),
        )
    )
    sequenced = with_sequence_columns(
        digests, ["sheet_id"], ["fetched_at", "fetch_id"], carry=["header"]
    )
    deltas = array(
        record(fetch_id="fetch_id", vote=lit(1)),
        record(fetch_id="following.fetch_id", vote=lit(-1)),
    )
    net_change, zero = col("surplus"), lit(0)
    changes = (
        sequenced.select("records", inline(deltas))
        .where(isnotnull("fetch_id"))
        .select("fetch_id", "vote", explode("records").alias("record"))
        .groupBy("fetch_id", "record")
        .agg(F.sum("vote").alias("surplus"))
        .groupBy("fetch_id")
        .agg(
            F.sum(greatest(net_change, zero)).alias("n_added"),
            F.sum(greatest(-net_change, zero)).alias("n_removed"),
        )
    )
    has_changed = ~equal_null("header", "previous.header") | (
        expr("n_added + n_removed") > 0
    )
    return (
        sequenced.join(changes, "fetch_id", "left")
        .fillna(0, ["n_added", "n_removed"])
        .select(
            "fetch_id",
            "sheet_id",
            col("previous.fetch_id").alias("previous_fetch_id"),
            "n_added",
            "n_removed",
            has_changed.alias("needs_rebuild"),
        )
    )
