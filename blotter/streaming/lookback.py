"""Table-backed state for lookups across micro-batches.

Without a watermark, Spark's state store would grow without bound, so history is stored in tables that are partitioned
by year and sorted by time. A batch reads only the weeks that its own rows fall in, so a row that is years late adds
one partition to the scan rather than every partition in between.
"""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
)

from blotter.functions.localtime import epoch_micros, floor_div, to_micros
from blotter.operators.folding import MergeSpec
from blotter.operators.joins import lookup_join
from blotter.scratch import materialize
from blotter.sinks.folded import MergeOnReadTable
from blotter.sinks.table import TableFolder
from blotter.streaming.runner import MicroBatch

YEAR_COLUMN = "stored_year"

# Above this limit, the closest date ranges are merged to keep the filter predicate short.
_MAX_RANGES_PER_FILTER = 16


class HistoryTable(MergeOnReadTable):
    """A table of events at time `start`, or of intervals from `start` to `end`.

    Each row is stored in every year partition it overlaps. The merge keys of `fold` must include `YEAR_COLUMN`.
    """

    def __init__(
        self,
        tables: TableFolder,
        name: str,
        start: str,
        end: str | None = None,
        fold: MergeSpec | None = None,
    ):
        self.start, self.end = start, end or start
        super().__init__(
            tables.table(name, partition_by=YEAR_COLUMN), fold, sort_by=[self.end]
        )

    def append(self, df: DataFrame, **tags) -> None:
        super().append(
            df.withColumn(
                YEAR_COLUMN, explode(sequence(F.year(self.start), F.year(self.end)))
            ),
            **tags,
        )

    def around(
        self, batch_df: DataFrame, tolerance: timedelta = timedelta()
    ) -> DataFrame:
        """Return unmerged rows within `tolerance` of any start time in `batch_df`. May include rows further away."""
        day = unix_date(col(self.start).cast("date"))
        margin = tolerance.days + 1
        weeks_df = (
            batch_df.groupBy(floor(day / 7))
            .agg(F.min(day) - margin, F.max(day) + margin)
            .toDF("week", "low", "high")
        )
        years = sequence(
            *(F.year(date_from_unix_date(bound)) for bound in ("low", "high"))
        )
        ranges = sorted(weeks_df.select("low", "high", years.alias("years")).collect())
        history_df = self.unfolded({year for week in ranges for year in week.years})

        indices_by_gap = sorted(
            range(1, len(ranges)),
            key=lambda index: ranges[index - 1].high - ranges[index].low,
        )
        split_points = sorted(
            {0, *indices_by_gap[: _MAX_RANGES_PER_FILTER - 1], len(ranges)}
        )
        day_start_sql = f"cast(date_from_unix_date({{}}) AS {history_df.schema[self.start].dataType.simpleString()})".format
        predicates = (
            f"{self.end} >= {day_start_sql(ranges[first].low)} AND {self.start} < {day_start_sql(ranges[stop - 1].high + 1)}"
            for first, stop in pairwise(split_points)
        )
        return history_df.filter(" OR ".join(predicates) or "false")

    def near(self, batch_df: DataFrame, key: str, tolerance: timedelta) -> DataFrame:
        """Return unmerged rows that start within `tolerance` of a row in `batch_df` with the same `key`.

        Bucketing by time turns the range join into an equi-join, so the result may include rows further away.
        """
        bucket = floor_div(epoch_micros(col(self.start)), to_micros(tolerance))
        join_keys_df = materialize(
            batch_df.select(
                key, explode(sequence(bucket - 1, bucket + 1)).alias("_slot")
            ).distinct()
        )
        history_df = self.around(batch_df, tolerance).withColumn("_slot", bucket)
        return lookup_join(history_df, join_keys_df, [key, "_slot"], "left_semi").drop(
            "_slot", YEAR_COLUMN
        )


def deduplicate_batch(
    batch: MicroBatch, seen_keys: HistoryTable, key: str
) -> DataFrame:
    """Return distinct rows not seen in earlier batches and record their keys. Rows sharing a `key` must be identical."""
    new_df = materialize(batch.rows.distinct())
    if seen_keys.exists():
        seen_df = seen_keys.around(new_df).filter(col("batch") < batch.number)
        new_df = materialize(
            new_df.join(
                lookup_join(seen_df, new_df.select(key), [key], "left_semi"),
                key,
                "left_anti",
            )
        )
    batch.append_to(
        seen_keys,
        new_df.select(
            key, seen_keys.start, lit(batch.number).cast("long").alias("batch")
        ),
    )
    return new_df
