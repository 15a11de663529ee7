"""Compute a row-level diff of two catalogues while minimising reads of unchanged data."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    when,
)

from puzzleshelf.operators.digest_tree import find_differing_keys
from puzzleshelf.operators.key_filter import KeyFilter
from puzzleshelf.operators.merge import compare_by_key
from puzzleshelf.operators.reshape import alias_columns, union_with_label
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.specs import LIST_COLUMNS, RECORD_KEYS, TABLE_SPECS
from puzzleshelf.plans.storage import DIGESTS
from puzzleshelf.session import run_named
from puzzleshelf.sources.keys import KeySet
from puzzleshelf.sources.scratch import materialize

ADDED = "added"
DROPPED = "dropped"
CHANGED = "changed"

_PARENTS = {"puzzle_id": "puzzle", "video_id": "video"}


class _CandidateKeys(NamedTuple):
    """Puzzle or video ids whose digests differ. Large sets also track ids ``in_both`` releases."""

    keys: KeySet
    in_both: KeyFilter | None = None
    are_most: bool = False

    def rows(self, release: Catalogue, name: str) -> DataFrame:
        """Fetch the candidate rows. Ids missing from the other release only need key columns."""
        if self.in_both is None:
            return release.fetch(name, self.keys)
        if self.are_most:
            # The diff discards the few unchanged rows, which is cheaper than an extra join.
            return self._blanked(release.table(name).where(self.keys.scan_filter), name)
        return self.keys.pick(self._blanked(release.near(name, self.keys), name))

    def _blanked(self, df: DataFrame, name: str) -> DataFrame:
        value_columns = [
            column for column in df.columns if column not in TABLE_SPECS[name].key
        ]
        if not value_columns:
            return df
        flagged_df = self.in_both.mark(df, self.keys.column, "_in_both")
        masked = {
            column: when(col("_in_both"), col(column)) for column in value_columns
        }
        return flagged_df.withColumns(masked).drop("_in_both")


def _find_candidate_keys(
    old: Catalogue, new: Catalogue
) -> dict[str, _CandidateKeys] | None:
    """Return the ids to compare per key column, or None unless both catalogues have digests."""
    if not (old.has(DIGESTS) and new.has(DIGESTS)):
        return None
    trees = [
        release.contents.read_with_patch(release.spark, DIGESTS)
        for release in (old, new)
    ]
    depth = min(old.contents.digest_depth, new.contents.digest_depth)
    differing_keys = materialize(find_differing_keys(*trees, depth, "in_both"))

    def get_candidates(key: str) -> _CandidateKeys:
        ids = differing_keys.where(isnotnull(key))
        if small_key_set := KeySet.if_few(ids.select(key)):
            return _CandidateKeys(small_key_set)
        n_stored = sum(
            release.contents.tables[_PARENTS[key]].totals.n_rows
            for release in (old, new)
        )
        in_both = KeyFilter.of(ids.where("in_both").select(key))
        return _CandidateKeys(
            KeySet(ids.select(key)), in_both, are_most=2 * ids.count() > n_stored
        )

    return run_named(old.spark, {key: partial(get_candidates, key) for key in _PARENTS})


def _normalise_for_comparison(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Deduplicate array values, flatten the ``video`` struct and keep one row per key."""
    distinct_arrays = {
        name: array_distinct(name) for name in LIST_COLUMNS if name in df.columns
    }
    columns = ("video.*" if name == "video" else name for name in df.columns)
    return (
        df.withColumns(distinct_arrays)
        .select(*columns)
        .drop("alt")
        .dropDuplicates(list(key))
    )


def diff_table(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose rows differ between two versions of a table."""
    id_column, *slot_columns = key = TABLE_SPECS[name].key
    kind = when(isnull("old"), ADDED).when(isnull("new"), DROPPED).otherwise(CHANGED)
    changed_columns = when(kind == CHANGED, array_join(sort_array("changed"), ","))
    # Key-only tables need a marker column so that the comparison can tell whether a row exists.
    versions = (
        _normalise_for_comparison(df, key).withColumn("is_present", lit(True))
        for df in (old, new)
    )
    diff = compare_by_key(*versions, key).where(size("changed") > 0)
    return diff.select(
        *alias_columns(
            record_id=col(id_column).cast("string"),
            slot_value=slot_columns[0] if slot_columns else lit(""),
        ),
        *alias_columns(change_kind=kind, changed_columns=changed_columns),
    )


def compare(old: Catalogue, new: Catalogue) -> DataFrame:
    """Return one row per key that was ``added``, ``dropped`` or ``changed`` in the ten tables.

    ``record_id`` is the puzzle or video id, ``slot_value`` is the host, constraint or setter in
    child tables, and ``changed_columns`` lists the columns that differ. Comparisons are null-safe.

    The digest trees identify the puzzles and videos that differ, and only their rows are fetched.
    A catalogue built for one of many small sheets has no digest tree and is compared in full.
    """
    candidates = _find_candidate_keys(old, new)

    def get_changes(name: str) -> DataFrame:
        if candidates is None:
            return diff_table(name, old.table(name), new.table(name))
        table_candidates = candidates[RECORD_KEYS[name]]
        return diff_table(
            name, table_candidates.rows(old, name), table_candidates.rows(new, name)
        )

    diffs = run_named(
        old.spark, {name: partial(get_changes, name) for name in RECORD_KEYS}
    )
    return union_with_label(diffs, "table_name")


def compare_published(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Run ``compare`` on two paths, each a catalogue root or a single version's folder."""
    return compare(Catalogue.open(spark, old_path), Catalogue.open(spark, new_path))
