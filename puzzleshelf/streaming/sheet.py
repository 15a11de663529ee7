"""Streaming jobs over sheet rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from puzzleshelf.functions.cells import non_empty_values, is_non_empty
from puzzleshelf.functions.links import ACCEPTED
from puzzleshelf.operators.reshape import (
    explode_entries,
    first_per_key,
    alias_columns,
    record,
    union_with_label,
)
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans import sheet
from puzzleshelf.plans.specs import CONSTRAINTS, SETTER
from puzzleshelf.plans.view import is_listed
from puzzleshelf.sources.changelog import LoggedTable
from puzzleshelf.sources.layout import (
    AKA_SLOTS,
    LOADED_COLUMNS,
    SETTER_SLOTS,
    SUBTYPE_SLOTS,
)
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import SCHEMAS
from puzzleshelf.streaming.jobs import LoggedStreamJob, StreamJob


class SheetIngest(StreamJob):
    """Append puzzles, their constraints and setters, and rejects to four outputs exactly once.

    A single stream reads each row once and writes all four outputs as separate partitions in one
    atomic commit, so readers never see a puzzle's setters before the puzzle itself.
    """

    INPUT_COLUMNS = ("row_no", *LOADED_COLUMNS)

    _ORIGIN = ("row_no", "route", "is_extra")
    OUTPUTS = {
        "puzzle": ("puzzle.*",),
        "puzzle_subtype": ("puzzle_id", "subtype"),
        "puzzle_setter": ("puzzle_id", "setter", "aka"),
        "rejects": ("cells.*",),
    }

    def writer(self, source: DataFrame) -> DataStreamWriter:
        def build_entry(
            output: Column, subtype: str = "", setter: str = "", aka: str = ""
        ) -> Column:
            slots = {"subtype": subtype, "setter": setter, "aka": aka}
            fields = {
                name: slot or lit(None).cast("string") for name, slot in slots.items()
            }
            return record(output=output, **fields)

        def route_slot(slot: str, output_name: str) -> Column:
            return when(is_accepted & is_non_empty(slot), output_name)

        is_accepted = col("route") == ACCEPTED
        output = col("output")
        entries = array(
            build_entry(when(is_accepted, "puzzle").otherwise("rejects")),
            *(
                build_entry(route_slot(slot, "puzzle_subtype"), subtype=slot)
                for slot in SUBTYPE_SLOTS
            ),
            *(
                build_entry(route_slot(slot, "puzzle_setter"), setter=slot, aka=aka)
                for slot, aka in zip(SETTER_SLOTS, AKA_SLOTS, strict=True)
            ),
        )
        output_df = (
            sheet.route(source)
            .select("*", inline(entries))
            .where(output.isNotNull())
            .select(
                *(*self._ORIGIN, "output", "puzzle_id", "subtype", "setter", "aka"),
                when(output == "puzzle", struct(*sheet.puzzle_columns())).alias(
                    "puzzle"
                ),
                when(output == "rejects", struct(*LOADED_COLUMNS)).alias("cells"),
            )
        )
        stream_writer = output_df.writeStream.format("parquet").partitionBy("output")
        return stream_writer.option("path", f"{self.root}/outputs")

    def _outputs(self) -> DataFrame:
        cells_ddl = ", ".join(f"{name} string" for name in LOADED_COLUMNS)
        schema = (
            "row_no bigint, route string, is_extra boolean, puzzle_id bigint, "
            "subtype string, setter string, aka string, "
            f"puzzle struct<{SCHEMAS['puzzle']}>, cells struct<{cells_ddl}>, output string"
        )
        return self.spark.read.schema(schema).parquet(f"{self.root}/outputs")

    def table(self, name: str) -> DataFrame:
        """Read one of the ``OUTPUTS``, with lineage columns identifying the source sheet row."""
        df = self._outputs().where(col("output") == name)
        return df.select(*self._ORIGIN, *self.OUTPUTS[name])

    def result(self) -> DataFrame:
        """Summarize the four outputs by ``route`` and ``is_extra``."""
        output = col("output")
        return (
            self._outputs()
            .groupBy("route", "is_extra")
            .agg(
                *alias_columns(
                    n_rows=count_if(output.isin("puzzle", "rejects")),
                    n_subtypes=count_if(output == "puzzle_subtype"),
                    n_setters=count_if(output == "puzzle_setter"),
                    first_row_no=F.min("row_no"),
                    last_row_no=F.max("row_no"),
                )
            )
        )


class AttachedExtras(LoggedStreamJob):
    """Enrich each extra puzzle with the title and date of its video's first primary row.

    Extras are stored immediately and updated when a first or lower-numbered primary row arrives.
    A stream-stream join could not retract a match, and would send a hot video's rows to one task.
    """

    INPUT_COLUMNS = ("row_no", *sheet.ROUTING_COLUMNS, "video_date")

    _PRIMARY = "primary_row_no bigint, video_title string, video_date string"
    _EXTRA = "row_no bigint, video_id string, serial_no string"
    PRIMARIES = LoggedTable(
        "primaries", f"video_id string, {_PRIMARY}", ("video_id",), filed_by="video_id"
    )
    EXTRAS = LoggedTable(
        "extras", f"{_EXTRA}, {_PRIMARY}", ("row_no",), filed_by="video_id"
    )

    def prepare(self, source: DataFrame) -> DataFrame:
        accepted = sheet.route(source).where(sheet.is_accepted())
        return accepted.select(
            "row_no", "is_extra", "video_id", "serial_no", "video_title", "video_date"
        )

    def changes(self, batch: DataFrame) -> Mapping[LoggedTable, DataFrame]:
        new_rows = self.settled(batch)
        existing = self.log.read(
            self.PRIMARIES, matching=new_rows.select("video_id").distinct()
        )
        incoming = new_rows.where("NOT is_extra").withColumnRenamed(
            "row_no", "primary_row_no"
        )
        candidates = union_with_label(
            {"known": existing, "new": incoming.select(*existing.columns)}, "age"
        )
        primaries = materialize(
            first_per_key(candidates, ["video_id"], ["primary_row_no"])
        )
        primary_upserts = primaries.where("age = 'new'").drop("age")

        extra_cols = ["row_no", "video_id", "serial_no"]
        stale = self.log.read(self.EXTRAS, matching=primary_upserts.select("video_id"))
        extras = (
            new_rows.where("is_extra")
            .select(*extra_cols)
            .unionByName(stale.select(*extra_cols))
        )
        enriched = lookup(
            extras, primaries.drop("age"), ["video_id"], "left", spread_by=["row_no"]
        )
        return {self.PRIMARIES: primary_upserts, self.EXTRAS: enriched}

    def result(self) -> DataFrame:
        return self.log.read(self.EXTRAS)


class LiveFacetCounts(LoggedStreamJob):
    """Count the distinct puzzles of each category per setter and per constraint.

    The state is keyed by both facet value and puzzle, so a popular value does not cause skew.
    """

    INPUT_COLUMNS = (
        *sheet.ROUTING_COLUMNS,
        "super_category",
        *SETTER_SLOTS,
        *SUBTYPE_SLOTS,
    )

    COUNTS = LoggedTable(
        "facet_counts",
        "super_category string, facet string, facet_value string, n_puzzles bigint",
        ("super_category", "facet", "facet_value"),
    )

    def prepare(self, source: DataFrame) -> DataFrame:
        facets = {
            SETTER.name: non_empty_values(SETTER_SLOTS),
            CONSTRAINTS.name: non_empty_values(SUBTYPE_SLOTS),
        }
        return (
            sheet.route(source)
            .where(sheet.is_accepted() & isnotnull("puzzle_id") & is_listed())
            .select(
                "puzzle_id",
                "super_category",
                explode_entries(facets).alias("facet", "slots"),
            )
            .select(
                "puzzle_id",
                "super_category",
                "facet",
                explode("slots").alias("facet_value"),
            )
            .dropDuplicates()
            .groupBy(*self.COUNTS.key)
            .agg(count("*").alias("n_puzzles"))
        )

    def changes(self, batch: DataFrame) -> Mapping[LoggedTable, DataFrame]:
        return {self.COUNTS: batch}

    def result(self) -> DataFrame:
        return self.log.read(self.COUNTS)
