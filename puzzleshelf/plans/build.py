"""Build a catalogue from one large sheet (lenient validation) or many small sheets (strict)."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from puzzleshelf.functions.cells import has_duplicate_values, sheet_date
from puzzleshelf.functions.links import ACCEPTED
from puzzleshelf.operators.checks import find_duplicate_keys
from puzzleshelf.operators.filters import any_of
from puzzleshelf.operators.reshape import (
    explode_entries,
    alias_columns,
    union_with_label,
)
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans import headers
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.sheet import (
    is_video_row,
    is_accepted,
    link_warnings,
    normalise,
    route,
)
from puzzleshelf.plans.specs import WIDE_VIEW
from puzzleshelf.plans.storage import write_catalogue, write_sheet_catalogues
from puzzleshelf.session import run_concurrently
from puzzleshelf.sources.layout import (
    HELPER_COLUMNS,
    HOST_SLOTS,
    SETTER_SLOTS,
    SUBTYPE_SLOTS,
)
from puzzleshelf.sources.scratch import (
    COMPRESSION_OPTIONS,
    materialize,
    short_lived_steps,
)
from puzzleshelf.sources.tables import write_table, write_tables
from puzzleshelf.sources.versions import VersionedFolder

REQUIRED_SHEET_COLUMNS = ("video_title", "puzzle_title", "video_type", "super_category")

BUILT = "built"
BAD_HEADER = "bad_header"
BAD_ROW = "bad_row"
DUPLICATE_KEY = "duplicate_key"


def _missing_value_reason() -> Column:
    """Return the reject reason if an accepted row would leave a required column null."""
    return (
        when(any_of(map(isnull, REQUIRED_SHEET_COLUMNS)), "missing_cell")
        .when(isnull("puzzle_id"), "bad_serial")
        .when(~col("is_extra") & isnull(sheet_date("video_date")), "bad_date")
    )


def _duplicate_slot_reason() -> Column:
    """Return the reject reason if a single accepted row would duplicate a child table's key."""
    return (
        when(has_duplicate_values(SUBTYPE_SLOTS), "repeated_subtype")
        .when(has_duplicate_values(SETTER_SLOTS), "repeated_setter")
        .when(~col("is_extra") & has_duplicate_values(HOST_SLOTS), "repeated_host")
    )


def _explode_keys(accepted: DataFrame) -> DataFrame:
    """Explode each row into one row per ``key``: its serial and, if primary, its video id."""
    keys_by_reason = {
        "repeated_serial": col("puzzle_id").cast("string"),
        "repeated_video": when(~col("is_extra"), col("video_id")),
    }
    return accepted.select(
        "*", explode_entries(keys_by_reason).alias("clash", "key")
    ).where(isnotnull("key"))


def with_reject_reasons(routed: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's reject reason, or null if the row is valid.

    When otherwise valid rows share a key, the first primary row is kept, falling back to the first
    row. Duplicates are detected on a narrow projection, and only rejected ones are joined back, in
    a single join.
    """
    row_error = coalesce(
        nullif("route", lit(ACCEPTED)),
        _missing_value_reason(),
        _duplicate_slot_reason(),
    )
    keys = routed.select(
        "row_no", "is_extra", "puzzle_id", "video_id", row_error.alias("fault")
    )
    exploded_keys = _explode_keys(materialize(keys).where(isnull("fault")))
    first_primary = F.min(when(~col("is_extra"), col("row_no")))
    duplicate_keys = (
        exploded_keys.groupBy("clash", "key")
        .agg(
            *alias_columns(
                n_claims=count("*"), holder=coalesce(first_primary, F.min("row_no"))
            )
        )
        .where("n_claims > 1")
    )
    rejected_duplicates = (
        lookup(
            exploded_keys,
            materialize(duplicate_keys),
            ["clash", "key"],
            spread_by=["row_no"],
        )
        .where("row_no <> holder")
        .groupBy("row_no")
        .agg(F.min("clash").alias("reason"))
    )
    validated = routed.join(materialize(rejected_duplicates), "row_no", "left")
    return validated.withColumn("reason", coalesce(row_error, "reason"))


def find_rejects(routed: DataFrame) -> DataFrame:
    """Return the row number, serial, link and ``reason`` of each rejected row."""
    rejects = with_reject_reasons(routed).where(isnotnull("reason"))
    return rejects.select("row_no", "serial_no", "video_link", "reason")


def build(sheet: DataFrame, root: str) -> DataFrame:
    """Publish the sheet as the next version under ``root`` and return its tables' row counts.

    Rows that would violate a key or not-null constraint are quarantined in the ``rejects`` table
    with all their columns, so that they can be fixed and loaded later.
    """
    spark = sheet.sparkSession
    is_rejected = isnotnull("reason")
    # No catalogue table uses the helper columns, so materialize them only for rejected rows.
    helpers = {name: when(is_rejected, col(name)) for name in HELPER_COLUMNS}
    with short_lived_steps(spark), VersionedFolder(spark, root).new_version() as folder:
        validated = materialize(
            with_reject_reasons(route(sheet)).withColumns(helpers),
            **COMPRESSION_OPTIONS
        )
        quarantined = validated.where(is_rejected).select(*sheet.columns, "reason")
        manifest, rejects = run_concurrently(
            spark,
            [
                partial(
                    write_catalogue, normalise(validated.where(~is_rejected)), folder
                ),
                partial(write_table, quarantined, folder, "rejects"),
            ],
        )
    extra_counts = {
        "rejects": rejects.agg(count("*").alias("n_rows")),
        WIDE_VIEW: Catalogue.at(spark, folder).row_count(WIDE_VIEW),
    }
    return manifest.select("table_name", "n_rows").union(
        union_with_label(extra_counts, "table_name")
    )


def _compute_sheet_outcomes(
    checked_sheets: DataFrame, routed: DataFrame, sheet_key: str
) -> DataFrame:
    """Return each sheet's ``outcome``, failure ``reason`` and, if built, puzzle and video counts."""
    routing_error = when(isnull("video_link") | isnull("video_title"), "missing_cell")
    sheet_stats = routed.groupBy(sheet_key).agg(
        *alias_columns(
            cell_fault=F.min(
                coalesce(routing_error, when(is_accepted(), _missing_value_reason()))
            ),
            slot_fault=F.min(when(is_accepted(), _duplicate_slot_reason())),
            n_puzzles=count_if(is_accepted()),
            n_videos=count_if(is_video_row()),
        )
    )
    exploded_keys = _explode_keys(routed.where(is_accepted()))
    key_violations = (
        find_duplicate_keys(exploded_keys, [sheet_key, "clash", "key"], "row_no")
        .groupBy(sheet_key)
        .agg(F.min("clash").alias("clash"))
    )
    outcome = (
        when(col("verdict") == headers.UNREADABLE, headers.UNREADABLE)
        .when(~headers.is_usable(), BAD_HEADER)
        .when(isnotnull("cell_fault"), BAD_ROW)
        .when(isnotnull(coalesce("slot_fault", "clash")), DUPLICATE_KEY)
        .otherwise(BUILT)
    )
    reason = coalesce(
        nullif("verdict", lit(headers.OK)), "cell_fault", "slot_fault", "clash"
    )
    counts = {
        n: when(outcome == BUILT, zeroifnull(n)) for n in ("n_puzzles", "n_videos")
    }
    return (
        checked_sheets.join(sheet_stats, sheet_key, "left")
        .join(key_violations, sheet_key, "left")
        .select(sheet_key, *alias_columns(outcome=outcome, reason=reason, **counts))
    )


def validate_sheets(
    checked_sheets: DataFrame, sheet_key: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the sheets' routed rows, including the ``keep`` columns, and each sheet's outcome."""
    routed = materialize(
        route(
            headers.parse_sheet_records(checked_sheets, [sheet_key, *keep]).drop(
                *HELPER_COLUMNS
            )
        )
    )
    return routed, _compute_sheet_outcomes(checked_sheets, routed, sheet_key)


def write_sheets(routed: DataFrame, sheets: DataFrame, folder: str) -> None:
    """Write the catalogues for ``sheets`` to a version folder, computing their rows only once."""
    write_sheet_catalogues(
        normalise(materialize(routed), sheets.columns), folder, sheets
    )


def build_sheets(checked_sheets: DataFrame, sheet_key: str, root: str) -> DataFrame:
    """Build each checked sheet on an all-or-nothing basis and return the outcomes.

    All sheets share the same few jobs and output tables, sorted by ``sheet_key``. Readers open one
    sheet's catalogue at a time. The outcomes and link warnings are stored alongside the catalogue
    tables.
    """
    spark = checked_sheets.sparkSession
    with short_lived_steps(spark), VersionedFolder(spark, root).new_version() as folder:
        routed, validation_results = validate_sheets(
            materialize(checked_sheets), sheet_key
        )
        warnings = link_warnings(routed, [sheet_key, "row_no"])
        reports = {"outcomes": validation_results, "link_warnings": warnings}
        outcomes = write_tables(reports, folder)["outcomes"]
        valid_sheets = outcomes.where(col("outcome") == BUILT).select(sheet_key)
        valid_rows = lookup(
            routed, valid_sheets, [sheet_key], "semi", spread_by=["row_no"]
        )
        write_sheets(valid_rows, valid_sheets, folder)
    return outcomes
