"""Tests for the cleanup of materialized intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

from puzzleshelf.sources.scratch import materialize, short_lived_steps


def test_only_retained_table_survives_context_exit(spark):
    with short_lived_steps(spark) as retain:
        intermediate_df = materialize(spark.range(5))
        files = [Path(urlparse(uri).path) for uri in intermediate_df.inputFiles()]
        retained_df = retain(intermediate_df.where("id > 1"))
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3
