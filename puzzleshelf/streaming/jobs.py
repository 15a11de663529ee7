"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from puzzleshelf.sources.changelog import ChangeLog, LoggedTable
from puzzleshelf.sources.scratch import short_lived_steps, write_intermediate


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoint in ``root`` and resumes from there."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result for all input processed so far from the stored outputs."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger at an interval such as ``"1 minute"``, or else process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(source).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.root}/progress")

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        query = self.start(source)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


class LoggedStreamJob(StreamJob):
    """A streaming job that commits table updates to a change log after each micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = ChangeLog(spark, f"{root}/tables")

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Aggregations emit only updated rows."""

    @abstractmethod
    def changes(self, batch: DataFrame) -> Mapping[LoggedTable, DataFrame]:
        """Return the changes to each stored table for one micro-batch of prepared rows."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize micro-batch data and read it back in the job's own session.

        The stream's cloned session may have adaptive query execution disabled.
        """
        return self.spark.read.schema(df.schema).parquet(write_intermediate(df))

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        expected_id = self.log.next_batch()
        if batch_id == expected_id:
            with short_lived_steps(self.spark):
                self.log.commit(self.changes(batch))
        elif batch_id == expected_id - 1:
            # This batch was committed before a restart. Replay it only to update Spark's state.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"The progress and the tables under {self.root} do not match."
            )
