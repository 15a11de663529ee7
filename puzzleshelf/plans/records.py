"""Look up stored puzzle and video records by primary key."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from puzzleshelf.operators.reshape import collect_sets
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.specs import KEY
from puzzleshelf.sources.keys import KeySet
from puzzleshelf.sources.scratch import materialize

FOUND = "found"
NO_PUZZLE = "no_puzzle"
NO_VIDEO = "no_video"

_KEY_TYPES = {KEY: "bigint", "video_id": "string"}


def _keys(
    catalogue: Catalogue, column: str, ids: DataFrame | Iterable[int | str]
) -> KeySet:
    typed_key = col(column).cast(_KEY_TYPES[column])
    if isinstance(ids, DataFrame):
        return KeySet.of(ids.select(typed_key))
    arrow_table = pa.table({column: pa.array({str(key) for key in ids}, pa.string())})
    keys_df = catalogue.spark.createDataFrame(arrow_table).select(typed_key)
    return KeySet.if_few(keys_df) or KeySet.of(keys_df)


def _fetch_videos(catalogue: Catalogue, keys: KeySet) -> DataFrame:
    solvers = collect_sets(
        catalogue.fetch("video_host", keys), ["video_id"], "host", "solvers"
    )
    return catalogue.fetch("video", keys).join(solvers, "video_id", "left")


def _join_records_to_keys(
    keys: KeySet, records: DataFrame, missing_outcome: str, columns: Sequence[str]
) -> DataFrame:
    outcome = coalesce("outcome", lit(missing_outcome)).alias("outcome")
    value_columns = [name for name in columns if name != keys.column]
    return keys.rows.join(records, keys.column, "left").select(
        keys.column, outcome, *value_columns
    )


def get_puzzle_records(
    catalogue: Catalogue, ids: DataFrame | Iterable[int]
) -> DataFrame:
    """Return the stored puzzle, listed or not, for each distinct ``puzzle_id`` in ``ids``.

    Each row includes the puzzle's video and its ``solvers``, ``setters`` and ``subtypes`` arrays.
    ``outcome`` flags a missing puzzle or video; its orphaned child rows are omitted.
    """
    keys = _keys(catalogue, KEY, ids)
    stored = puzzles = materialize(catalogue.fetch("puzzle", keys))
    for column in ("setter", "subtype"):
        children = catalogue.fetch(f"puzzle_{column}", keys)
        puzzles = puzzles.join(
            collect_sets(children, [KEY], column, f"{column}s"), KEY, "left"
        )
    video_keys = KeySet.of(stored.select("video_id"))
    videos = _fetch_videos(catalogue, video_keys).drop("video_type", "super_category")
    matched_videos = videos.withColumn("outcome", lit(FOUND))
    records = lookup(
        puzzles,
        matched_videos,
        ["video_id"],
        "left",
        spread_by=[KEY],
        sample_from=stored,
    )
    columns = [*stored.columns, *videos.drop("video_id").columns, "setters", "subtypes"]
    return _join_records_to_keys(
        keys, records.fillna(NO_VIDEO, "outcome"), NO_PUZZLE, columns
    )


def get_video_records(
    catalogue: Catalogue, ids: DataFrame | Iterable[str]
) -> DataFrame:
    """Return the stored video and its ``solvers`` for each distinct ``video_id`` in ``ids``."""
    keys = _keys(catalogue, "video_id", ids)
    videos = _fetch_videos(catalogue, keys)
    return _join_records_to_keys(
        keys, videos.withColumn("outcome", lit(FOUND)), NO_VIDEO, videos.columns
    )
