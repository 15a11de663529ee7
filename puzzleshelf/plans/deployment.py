"""Scheduled deployment that builds each sheet's catalogue from its latest valid fetch."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from puzzleshelf.operators.reshape import first_per_key, union_by_name
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans.build import BUILT, validate_sheets, write_sheets
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.headers import check_fetches
from puzzleshelf.plans.sheet import link_warnings
from puzzleshelf.plans.specs import BUILD_STAMP, WIDE_VIEW
from puzzleshelf.plans.storage import VersionMetadata
from puzzleshelf.plans.view import build_wide_view
from puzzleshelf.sources.changelog import ChangeLog, LoggedTable
from puzzleshelf.sources.scratch import materialize, short_lived_steps
from puzzleshelf.sources.tables import BASE_TABLES, BaseTables
from puzzleshelf.sources.versions import VersionedFolder, read_across_versions

_FETCH_SCHEMA = "sheet_id bigint, fetch_id bigint, fetched_at timestamp"
OUTCOMES = LoggedTable(
    "outcomes", f"{_FETCH_SCHEMA}, outcome string, reason string", filed_by="fetch_id"
)
WARNINGS = LoggedTable(
    "warnings", "fetch_id bigint, row_no int, video_link string, warning string"
)
LIVE = LoggedTable(
    "live", f"{_FETCH_SCHEMA}, build bigint", ("sheet_id",), filed_by="sheet_id"
)


class Deployment:
    """Manages the live catalogue of every sheet under ``root``.

    Each run builds one new version containing all sheets that have a newer valid fetch. A single
    commit then records the outcomes and points those sheets to that version. Readers see the
    previous state until the commit, and an interrupted run can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._log = ChangeLog(spark, f"{root}/runs")
        self._builds = VersionedFolder(spark, f"{root}/builds")

    def exists(self) -> bool:
        return self._log.next_batch() > 0

    def deploy(self, fetches: DataFrame) -> None:
        """Ingest fetches in any order. Already processed fetches are skipped before parsing."""
        with short_lived_steps(self._spark):
            processed = self._log.read(OUTCOMES, matching=fetches.select("fetch_id"))
            new_fetches = materialize(
                check_fetches(fetches.join(processed, "fetch_id", "anti"))
            )
            if self.exists() and new_fetches.isEmpty():
                return
            routed, validation_results = validate_sheets(
                new_fetches, "fetch_id", keep=["sheet_id"]
            )
            outcomes = materialize(
                validation_results.join(new_fetches, "fetch_id").select(
                    *processed.columns
                )
            )

            valid_fetches = outcomes.where(col("outcome") == BUILT).drop(
                "outcome", "reason"
            )
            live = self._log.read(
                LIVE, matching=valid_fetches.select("sheet_id").distinct()
            )
            order = ["fetched_at", "fetch_id"]
            latest = first_per_key(
                union_by_name([live, valid_fetches]),
                ["sheet_id"],
                order,
                descending=True,
            )
            promoted = materialize(latest.where(isnull("build")))

            build_no = self._builds.next_number()
            rows = lookup(routed, promoted, ["fetch_id"], "semi", spread_by=["row_no"])
            with self._builds.new_version(build_no) as folder:
                write_sheets(rows, promoted.select("sheet_id"), folder)
            self._log.commit(
                {
                    OUTCOMES: outcomes,
                    WARNINGS: link_warnings(routed, ["fetch_id", "row_no"]),
                    LIVE: promoted.withColumn("build", lit(build_no).cast("bigint")),
                }
            )

    def live_fetches(self) -> DataFrame:
        """Return the fetch that each sheet's live catalogue was built from."""
        return self._log.read(LIVE).drop("build")

    def failures(self) -> DataFrame:
        """Return the fetches that failed to build, with their ``outcome`` and ``reason``."""
        return self._log.read(OUTCOMES).where(col("outcome") != BUILT)

    def warnings(self) -> DataFrame:
        """The rows of all fetches whose link has no video id."""
        return self._log.read(WARNINGS)

    def open(self, sheet_id: int) -> Catalogue:
        """Open a sheet's live catalogue."""
        live = self._log.read(LIVE).where(col("sheet_id") == sheet_id).first()
        if live is None:
            raise ValueError(f"The sheet {sheet_id} has no live catalogue.")
        [version] = self._builds.versions([live.build])
        return Catalogue.at(self._spark, version.folder, sheet_id)

    def read_all(self, query: Callable[[Catalogue], DataFrame]) -> DataFrame:
        """Run ``query`` on all live catalogues combined; each table has a ``sheet_id`` column.

        Each table is a single scan over all builds that still have a live sheet, so the view is
        joined once regardless of the number of builds.
        """
        live = materialize(self._log.read(LIVE).select("sheet_id", "build"))
        builds = {row.build for row in live.select("build").distinct().collect()}
        versions = self._builds.versions(builds) or [self._builds.newest()]
        tables = VersionMetadata.load(self._spark, versions[-1].folder).tables

        @cache
        def read_table(name: str) -> DataFrame:
            if name == WIDE_VIEW:
                return build_wide_view(
                    BaseTables(*map(read_table, BASE_TABLES)), ["sheet_id"]
                )
            rows = read_across_versions(
                self._spark, versions, name, tables[name].schema, "build"
            )
            if name == BUILD_STAMP:
                return lookup(live, rows, ["build"], spread_by=["sheet_id"]).drop(
                    "build"
                )
            return lookup(
                rows, live, live.columns, "semi", spread_by=rows.columns
            ).drop("build")

        return query(Catalogue(self._spark, read_table))
