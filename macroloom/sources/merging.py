"""Merge rules that resolve rows with the same key during an upsert."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from macroloom.operators.unions import union_all


@dataclass(frozen=True)
class MergeRule:
    """Strategy for merging writes into a table. The default is append-only."""

    def reduce(self, df: DataFrame) -> DataFrame:
        """Return the rows to store for a single write."""
        return df

    def combine(self, writes: Sequence[DataFrame]) -> DataFrame:
        """Merge multiple writes, ordered oldest first, into the current table contents."""
        return self.reduce(union_all(writes))


@dataclass(frozen=True)
class KeepDistinct(MergeRule):
    """Deduplicate rows on all columns."""

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.distinct()


@dataclass(frozen=True)
class KeepLatest(MergeRule):
    """Keep the row with the highest ``order`` for each key; nulls sort lowest.

    Columns in ``least`` and ``greatest`` instead take the minimum and maximum over all rows of
    the key. The result is independent of row order, batching and duplicates, so late and
    replayed writes are safe.
    """

    key: Sequence[str]
    order: Sequence[str] = ()
    least: Sequence[str] = ()
    greatest: Sequence[str] = ()

    def reduce(self, df: DataFrame) -> DataFrame:
        excluded_columns = {*self.key, *self.least, *self.greatest}
        value_columns = [name for name in df.columns if name not in excluded_columns]
        latest_row = max_by(struct(*value_columns), struct(*self.order))
        merged = df.groupBy(*self.key).agg(
            *(latest_row[name].alias(name) for name in value_columns),
            *(F.min(name).alias(name) for name in self.least),
            *(F.max(name).alias(name) for name in self.greatest),
        )
        return merged.select(df.columns)


@dataclass(frozen=True)
class KeepLastWrite(MergeRule):
    """Keep each key's rows from the latest write containing it; a key may have multiple rows."""

    key: Sequence[str]

    def combine(self, writes: Sequence[DataFrame]) -> DataFrame:
        key, (base, *updates) = list(self.key), writes
        changes = union_all(
            df.withColumn("_write", lit(n)) for n, df in enumerate(updates)
        )
        latest_writes = changes.groupBy(key).agg(F.max("_write").alias("_write"))
        latest_rows = changes.join(latest_writes, [*key, "_write"], "semi").drop(
            "_write"
        )
        return base.join(latest_writes, key, "anti").unionByName(latest_rows)


MERGE_RULES_BY_NAME = {
    rule.__name__: rule for rule in (MergeRule, KeepDistinct, KeepLatest, KeepLastWrite)
}
