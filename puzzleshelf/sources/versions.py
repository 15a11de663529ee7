"""Replace several tables atomically by writing each version to its own folder."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part, substring_index

from puzzleshelf.sources.files import create_empty_file, list_names
from puzzleshelf.sources.tables import table_path

_MARKERS_PER_GROUP = 256


class Version(NamedTuple):
    number: int
    folder: str


@dataclass(frozen=True)
class VersionedFolder:
    """Versioned storage under ``root``, for a single writer and any number of readers.

    A version is published by creating one empty marker file after all its tables are written.
    Nothing is renamed, overwritten or deleted, so this is safe on object stores, and an
    interrupted run leaves the previous version current. Markers are stored in numbered groups, so
    looking up one version does not require listing the full history.
    """

    spark: SparkSession
    root: str

    def _groups(self) -> list[int]:
        return sorted(map(int, list_names(self.spark, f"{self.root}/published")))

    def _in_group(self, group: int) -> list[Version]:
        names = list_names(self.spark, f"{self.root}/published/{group}")
        return sorted(
            Version(int(name.partition("-")[0]), f"{self.root}/{name}")
            for name in names
        )

    def versions(self, numbers: Collection[int] | None = None) -> list[Version]:
        """List published versions, oldest first, optionally filtered by version number."""
        if numbers is None:
            return [
                version for group in self._groups() for version in self._in_group(group)
            ]
        groups = sorted({number // _MARKERS_PER_GROUP for number in numbers})
        return [
            v for group in groups for v in self._in_group(group) if v.number in numbers
        ]

    def newest(self) -> Version | None:
        non_empty_groups = filter(None, map(self._in_group, reversed(self._groups())))
        return next(non_empty_groups, [None])[-1]

    def next_number(self) -> int:
        latest = self.newest()
        return latest.number + 1 if latest else 0

    def current(self) -> str:
        """Return the folder of the latest published version."""
        latest = self.newest()
        if not latest:
            raise FileNotFoundError(f"Nothing has been published under {self.root}.")
        return latest.folder

    @contextmanager
    def new_version(self, number: int | None = None) -> Iterator[str]:
        """Yield the folder for a new version, and publish it if the block succeeds."""
        number = self.next_number() if number is None else number
        name = f"{number:08d}-{uuid.uuid4().hex}"
        yield f"{self.root}/{name}"
        group = number // _MARKERS_PER_GROUP
        create_empty_file(self.spark, f"{self.root}/published/{group}/{name}")


def read_across_versions(
    spark: SparkSession,
    versions: Collection[Version],
    name: str,
    schema: str,
    label: str,
) -> DataFrame:
    """Read versions of an unpartitioned table in one scan, with the version number as ``label``."""
    df = spark.read.schema(schema).parquet(
        *(table_path(v.folder, name) for v in versions)
    )
    version_folder = split_part("_metadata.file_path", lit("/"), lit(-3))
    return df.withColumn(label, substring_index(version_folder, "-", 1).cast("bigint"))
