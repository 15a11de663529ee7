import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from puzzleshelf.llm.arrays import SLICE_BYTES
from puzzleshelf.llm.batches import BATCH_BYTES_CONFIG_KEY, small_batches
from tests.helpers import values_of


@pytest.mark.parametrize("n_rows, row_bytes", [(2000, 5000), (3, 3 * SLICE_BYTES)])
def test_limits_batch_size_without_data_loss(spark, n_rows, row_bytes):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    ids_df = spark.range(n_rows, numPartitions=1)
    text_df = ids_df.select(repeat(lit("x"), row_bytes).alias("text"))
    with small_batches(spark):
        sizes = values_of(text_df.mapInArrow(measure_batch_sizes, "size long"), "size")
    assert sum(sizes) == n_rows * row_bytes and max(sizes) <= SLICE_BYTES + row_bytes


def test_restores_batch_size_config_after_failure(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: "5m"})
    with pytest.raises(OSError), small_batches(spark):
        raise OSError("stopped by the test")
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "5m"
