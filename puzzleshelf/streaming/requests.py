"""A streaming job over the browse request log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    date_sub,
    desc,
    explode,
    inline,
    size,
)

from puzzleshelf.functions.times import utc_day
from puzzleshelf.operators.ordering import top_k
from puzzleshelf.sources.changelog import LoggedTable
from puzzleshelf.streaming.jobs import LoggedStreamJob

PERIOD_DAYS = 7
TOP_N_SELECTIONS = 10


class TrendingSelections(LoggedStreamJob):
    """Rank each facet's most clicked values over sliding windows starting at every UTC midnight.

    Clicks are aggregated per day, and the daily counts are summed into windows at read time.
    """

    CLICKS = LoggedTable(
        "daily_clicks",
        "day date, facet string, choice string, n_requests bigint",
        ("day", "facet", "choice"),
    )

    def prepare(self, source: DataFrame) -> DataFrame:
        return (
            source.select(
                "request_id", utc_day("requested_at").alias("day"), "selections"
            )
            .where(size("selections") > 0)
            .dropDuplicates(["request_id"])
            .select("day", inline(array_distinct("selections")))
            .dropna()
            .groupBy(*self.CLICKS.key)
            .agg(count("*").alias("n_requests"))
        )

    def changes(self, batch: DataFrame) -> Mapping[LoggedTable, DataFrame]:
        return {self.CLICKS: batch}

    def result(self) -> DataFrame:
        start_dates = explode(
            array(*(date_sub("day", days) for days in range(PERIOD_DAYS)))
        )
        window_counts = (
            self.log.read(self.CLICKS)
            .withColumn("start_date", start_dates)
            .groupBy("start_date", "facet", "choice")
            .agg(F.sum("n_requests").alias("n_requests"))
        )
        order_by = [desc("n_requests"), "choice"]
        return top_k(window_counts, ["start_date", "facet"], order_by, TOP_N_SELECTIONS)
