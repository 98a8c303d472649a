"""Merge appended rows into one row per key, by aggregating them or keeping the latest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    max_by,
    shiftright,
    struct,
    xxhash64,
)

from blotter.operators.sizing import fits_broadcast, max_broadcast_keys

# Number of low-order bits to drop when bucketing keys, from finest to coarsest.
_COARSENING_LEVELS = (0, 2, 4, 7, 10, 14, 20)


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging rows with the same key. The spec is plain data, so a table can pass it to its readers.

    Attributes:
        keys: the columns that identify a row.
        newest_by: ordering columns; the entire row with the greatest values is kept. If empty, non-key columns are
            summed, and a key is dropped when all its sums are zero.
        extremes: columns aggregated with "min" or "max" instead of a sum.
        shown: SQL predicate selecting the merged rows that are visible to readers.
        hidden: the columns hidden from readers.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    extremes: Mapping[str, str] = field(default_factory=dict)
    shown: str = "true"
    hidden: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge rows by key. Merging incrementally gives the same result as merging all at once."""
        value_cols = [name for name in df.columns if name not in self.keys]
        by_key = df.groupBy(*self.keys)
        if self.newest_by:
            latest_df = by_key.agg(
                max_by(struct(*value_cols), struct(*self.newest_by)).alias("winner")
            )
            return latest_df.select(*self.keys, "winner.*").select(df.columns)
        totals_df = by_key.agg(
            *(
                F.expr(f"{self.extremes.get(name, 'sum')}(`{name}`) AS `{name}`")
                for name in value_cols
            )
        )
        nonzero_filter = " OR ".join(
            f"`{name}` != 0" for name in value_cols if name not in self.extremes
        )
        return totals_df.filter(nonzero_filter or "true").select(df.columns)

    def update(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge materialized updates into a materialized, already merged base table.

        If the base table is large, only rows in the key buckets affected by the updates are shuffled.
        """
        bucket = None if fits_broadcast(base_df) else self._neighbourhood(updates_df)
        if bucket is None:
            return self.apply(base_df.unionByName(updates_df))
        affected_buckets_df = broadcast(
            updates_df.select(bucket.alias("_near")).distinct()
        )
        same_bucket = bucket == col("_near")
        merged_df = self.apply(
            base_df.join(affected_buckets_df, same_bucket, "left_semi").unionByName(
                updates_df
            )
        )
        return base_df.join(affected_buckets_df, same_bucket, "left_anti").unionByName(
            merged_df
        )

    def _neighbourhood(self, updates_df: DataFrame) -> Column | None:
        """Return the finest key bucketing whose affected buckets fit in a broadcast, or None if there is none.

        A single bigint key is not hashed: such keys increase over time, and most updates affect recent ones.
        """
        key = xxhash64(*self.keys)
        if [dtype for _, dtype in updates_df.select(*self.keys).dtypes] == ["bigint"]:
            key = coalesce(*self.keys, key)
        bucket_exprs = [shiftright(key, bits) for bits in _COARSENING_LEVELS]
        bucket_counts = updates_df.agg(
            *map(approx_count_distinct, bucket_exprs)
        ).first()
        limit = max_broadcast_keys(updates_df.sparkSession)
        # Use half the limit to allow for the error of the approximate counts, which is a few percent.
        return next(
            (
                expr
                for expr, count in zip(bucket_exprs, bucket_counts)
                if 2 * count <= limit
            ),
            None,
        )
