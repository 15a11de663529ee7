"""Read API for opening, listing, browsing and running SQL queries on a catalogue."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import cache, cached_property, partial
from typing import Any, NamedTuple, Self

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from puzzleshelf.operators import bitmaps
from puzzleshelf.operators.merge import xor_bitmaps
from puzzleshelf.operators.paging import page
from puzzleshelf.plans import facet_index
from puzzleshelf.plans.browse import BrowseRequest, BrowseResult, browse
from puzzleshelf.plans.specs import (
    BUILD_STAMP,
    HEADINGS,
    KEY,
    MANIFEST,
    SUBTABLES,
    SUDOKU_PUZZLES,
    TABLE_SPECS,
    WIDE_VIEW,
)
from puzzleshelf.plans.storage import (
    CONTENTS_FILE,
    FACET_INDEX,
    VersionMetadata,
    patch_table_name,
)
from puzzleshelf.plans.view import (
    category_tables,
    assign_subtables,
    union_subtables,
    build_wide_view,
)
from puzzleshelf.sources.files import exists, qualify_path
from puzzleshelf.sources.keys import MAX_LISTED_KEYS, KeySet
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import BASE_TABLES, BaseTables
from puzzleshelf.sources.versions import VersionedFolder

# At or above this fraction of a table, scanning a few columns is cheaper than fetching whole rows.
_COMMON_SHARE = 0.05
_CATEGORY_SPECIFIC_COLUMNS = [
    name for name in HEADINGS if name not in SUDOKU_PUZZLES.columns
]


class _IndexMatches(NamedTuple):
    """Puzzles matching a request's indexed values, with ``ids`` if a key lookup is worthwhile.

    The matches are exact if the request has no other conditions.
    """

    bitmap: DataFrame
    count: DataFrame
    is_exact: bool
    ids: KeySet | None = None


class Catalogue:
    """The base tables, wide view, category tables and, once published, manifest and build stamp.

    Tables are loaded lazily, with no file listing before first use. A catalogue that does not share
    its version uses the version metadata (``contents``) to prune partitions and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        is_published: bool = True,
        contents: VersionMetadata | None = None,
    ):
        self.spark, self.table = spark, cache(read_table)
        self.is_published = is_published
        self.contents = contents

    @classmethod
    def derive(cls, base: BaseTables) -> Self:
        """Derive an unpublished, lazily evaluated catalogue from the base tables."""
        wide = build_wide_view(base)
        tables = {**base.by_name(), WIDE_VIEW: wide, **category_tables(wide)}
        return cls(wide.sparkSession, tables.__getitem__, is_published=False)

    @classmethod
    def _whole(cls, spark: SparkSession, contents: VersionMetadata) -> Self:
        def read_table(name: str) -> DataFrame:
            if name != WIDE_VIEW:
                return contents.read(spark, name)
            bucketed = (
                contents.tables[table].read_bucketed(spark) for table in BASE_TABLES
            )
            return build_wide_view(
                BaseTables(*bucketed), hot_videos=contents.hot_videos
            )

        return cls(spark, read_table, contents=contents)

    @classmethod
    def _of_sheet(
        cls, spark: SparkSession, contents: VersionMetadata, sheet: object
    ) -> Self:
        [key], manifest = contents.scope, contents.read(spark, MANIFEST)
        sheet_filter = col(key) == lit(sheet).try_cast(manifest.schema[key].dataType)
        if manifest.where(sheet_filter).isEmpty():
            raise ValueError(f"No catalogue was built for the {key} {sheet!r}.")

        @cache
        def read_table(name: str) -> DataFrame:
            if name == WIDE_VIEW:
                return build_wide_view(
                    BaseTables(*map(read_table, BASE_TABLES)),
                    [key],
                    contents.hot_videos,
                )
            rows = contents.read(spark, name)
            return rows if name == BUILD_STAMP else rows.where(sheet_filter)

        return cls(spark, lambda name: read_table(name).drop(key))

    @classmethod
    def at(cls, spark: SparkSession, folder: str, sheet: object = None) -> Self:
        """Open the version in ``folder``. ``sheet`` is required for a multi-sheet version."""
        contents = VersionMetadata.load(spark, folder)
        if sheet is None and contents.scope:
            [key] = contents.scope
            raise ValueError(
                f"This build holds several sheets; choose one by its {key}."
            )
        if sheet is None:
            return cls._whole(spark, contents)
        if not contents.scope:
            raise ValueError("This catalogue has no sheets to choose from.")
        return cls._of_sheet(spark, contents, sheet)

    @classmethod
    def open(cls, spark: SparkSession, location: str, sheet: object = None) -> Self:
        """Open a version folder, or the latest version under a root, without loading its tables."""
        if exists(spark, f"{location}/{CONTENTS_FILE}"):
            return cls.at(spark, qualify_path(spark, location), sheet)
        return cls.at(spark, VersionedFolder(spark, location).current(), sheet)

    def has(self, table_name: str) -> bool:
        return self.contents is not None and table_name in self.contents.tables

    @cached_property
    def base(self) -> BaseTables:
        return BaseTables(*map(self.table, BASE_TABLES))

    @property
    def wide(self) -> DataFrame:
        return self.table(WIDE_VIEW)

    @property
    def stamp(self) -> DataFrame:
        return self.table(BUILD_STAMP)

    @property
    def manifest(self) -> DataFrame:
        """Each table's stored row count and fingerprint, and the release token."""
        return self.table(MANIFEST)

    def row_count(self, name: str) -> DataFrame:
        """Return one row with the ``n_rows`` of a table or view, using the manifest if available."""
        if not self.is_published:
            return self.table(name).agg(F.count("*").alias("n_rows"))
        counts = self.manifest.where(
            col("table_name").isin(*SUBTABLES.get(name, [name]))
        )
        return counts.agg(F.sum("n_rows").alias("n_rows"))

    def near(self, name: str, keys: KeySet) -> DataFrame:
        """Scan a table pruned by puzzle or video ids. The result may include non-matching rows."""
        if name == WIDE_VIEW:
            category_details = self.near("puzzle", keys).select(
                KEY, *_CATEGORY_SPECIFIC_COLUMNS
            )
            subtable_rows = union_subtables(lambda subtable: self.near(subtable, keys))
            return (
                subtable_rows.drop(*_CATEGORY_SPECIFIC_COLUMNS)
                .join(category_details, KEY)
                .select(*HEADINGS)
            )
        rows = (
            self.contents.tables[name].read_near(keys)
            if self.has(name)
            else self.table(name)
        )
        return rows.where(keys.scan_filter)

    def fetch(self, name: str, keys: KeySet) -> DataFrame:
        """Return the rows of a table or view that match the given puzzle or video ids."""
        return keys.pick(self.near(name, keys))

    def facet_index(self) -> DataFrame:
        """Return the bitmap index of all facet values, computing it if it is not stored."""
        if not self.has(FACET_INDEX):
            return facet_index.build_postings(assign_subtables(self.wide))
        index = self.contents.read_with_patch(self.spark, FACET_INDEX)
        return (
            xor_bitmaps(index, "bits")
            if self.has(patch_table_name(FACET_INDEX))
            else index
        )

    def _consult_index(self, name: str, request: BrowseRequest) -> _IndexMatches | None:
        """Look up a request in the facet index. No Spark job runs if it has no indexed terms."""
        if name not in SUBTABLES or not self.has(FACET_INDEX):
            return None
        conditions = facet_index.get_request_terms(TABLE_SPECS[name], request)
        terms = conditions - {None}
        is_exact = None not in conditions
        index = self.contents.read_with_patch(self.spark, FACET_INDEX)
        bitmap = facet_index.lookup_matching_bitmap(index, name, terms)
        if not terms:
            return _IndexMatches(bitmap, self.row_count(name), is_exact)

        count = bitmap.agg(bitmaps.size().alias("n_rows")).toArrow()
        n_rows = sum(
            self.contents.tables[table].totals.n_rows for table in SUBTABLES[name]
        )
        n_matches, ids = count["n_rows"][0].as_py(), None
        if n_matches <= MAX_LISTED_KEYS:
            ids = KeySet.if_few(bitmaps.unpack(bitmap, KEY))
        elif n_matches < _COMMON_SHARE * n_rows:
            ids = KeySet(bitmaps.unpack(materialize(bitmap), KEY))
        return _IndexMatches(bitmap, self.spark.createDataFrame(count), is_exact, ids)

    def candidates(self, name: str, request: BrowseRequest) -> DataFrame:
        """Return a superset of the rows matching the request, pruned by the index if possible."""
        matches = self._consult_index(name, request)
        return (
            self.near(name, matches.ids)
            if matches and matches.ids
            else self.table(name)
        )

    def _page_by_id(
        self, name: str, bitmap: DataFrame, request: BrowseRequest
    ) -> DataFrame:
        sort = request.sort or TABLE_SPECS[name].sort
        size = request.page_size
        ids = page(
            bitmaps.unpack(bitmap, KEY), sort, [KEY], size + 1, request.after
        ).select(KEY)
        rows = self.fetch(name, KeySet.if_few(ids) or KeySet.of(ids))
        return page(rows, sort, [KEY], size).drop(*request.exclude)

    def browse(self, name: str, request: BrowseRequest) -> BrowseResult:
        """Execute a browse request on one table.

        The index bitmaps of the selected values are intersected. If few rows match, they are
        fetched once and reused for the count, facets and page. Otherwise the facet columns are
        scanned, but an index that covers the whole request still provides the count and, when
        sorting by id, the page's ids. Unfiltered counts come from the manifest.
        """
        spec = TABLE_SPECS[name]
        matches = self._consult_index(name, request)
        if matches and matches.ids:
            return browse(self.near(name, matches.ids), spec, request, is_stored=False)
        result = browse(self.table(name), spec, request)
        if not (matches and matches.is_exact):
            return (
                result
                if request.narrows
                else replace(result, count=self.row_count(name))
            )
        if (request.sort or spec.sort).column == KEY:
            fetch_page = partial(self._page_by_id, name, matches.bitmap, request)
            result = replace(result, find_page=fetch_page)
        return replace(result, count=matches.count)

    def register_views(self) -> None:
        """Register all tables and the wide view as temporary views in this session."""
        for name in (*TABLE_SPECS, *((BUILD_STAMP,) if self.is_published else ())):
            self.table(name).createOrReplaceTempView(name)

    def sql(
        self, sql_text: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a single read-only query with ``:name`` parameters.

        The SQL is wrapped in a subquery, so Spark's parser rejects statements that modify data. This
        protects the catalogue but is not a sandbox: a query can read anything the session can.
        """
        self.register_views()
        query = f"SELECT * FROM (\n{sql_text.rstrip().removesuffix(';')}\n)"
        try:
            return self.spark.sql(query, args=dict(parameters or {}))
        except ParseException as error:
            raise ValueError(
                f"Only a single, well-formed query can be run: {sql_text}"
            ) from error
