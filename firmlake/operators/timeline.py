"""Version comparisons for tables that store one full snapshot per ``batch_id``."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.errors import FirmlakeError

MAX_PERIODS = 10_000


def collect_periods(df: DataFrame, period: Column | str) -> list[str]:
    """Collect the sorted distinct values of a column whose cardinality grows only with time."""
    values = df.select(period).distinct().limit(MAX_PERIODS + 1).collect()
    if len(values) > MAX_PERIODS:
        raise FirmlakeError(
            f"more than {MAX_PERIODS} periods; select a shorter span of time"
        )
    return sorted(value for (value,) in values)


@dataclass(frozen=True)
class Timeline:
    """The batch ids of a table's snapshots, oldest first."""

    batch_ids: Sequence[str]

    @classmethod
    def of(cls, snapshots: DataFrame) -> "Timeline":
        return cls(collect_periods(snapshots, "batch_id"))

    def __len__(self) -> int:
        return len(self.batch_ids)

    def __or__(self, other: "Timeline") -> "Timeline":
        return Timeline(sorted({*self.batch_ids, *other.batch_ids}))

    def in_force_at(self, batch_id: str) -> str | None:
        """Return the latest batch id at or before ``batch_id``, or None."""
        count = bisect_right(self.batch_ids, batch_id)
        return self.batch_ids[count - 1] if count else None

    def version(self, df: DataFrame, as_of: str | None = None) -> DataFrame:
        """Return the snapshot as of a batch id (default: the latest), or no rows if none exists."""
        batch_id = (
            self.in_force_at(as_of) if as_of else max(self.batch_ids, default=None)
        )
        return df.filter(F.col("batch_id") == batch_id).drop("batch_id")

    def position(self) -> Column:
        """Return the 0-based position of a row's ``batch_id`` in the timeline."""
        return F.array_position(self._array(), F.col("batch_id")).cast("int") - 1

    def batch_at(self, position: Column) -> Column:
        """Return the batch id at ``position``, or null if out of range."""
        return F.get(self._array(), position)

    def steps(self, df: DataFrame) -> DataFrame:
        """Align each snapshot with the previous one for comparison.

        A row appears under its own ``batch_id`` with ``is_later`` true, and under the next with
        ``is_later`` false. Grouping by ``batch_id`` and a key then compares the two snapshots in
        one aggregation. The first ``batch_id`` has no predecessor and is omitted.
        """
        sides = df.withColumn("is_later", F.expr("explode(array(true, false))"))
        target_position = self.position() + F.expr("IF(is_later, 0, 1)")
        return sides.filter(target_position.between(1, len(self) - 1)).withColumn(
            "batch_id", self.batch_at(target_position)
        )

    def presence(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``seen``, the sorted distinct positions of the snapshots containing each key."""
        return df.groupBy(*keys).agg(
            F.sort_array(F.collect_set(self.position())).alias("seen")
        )

    def stretches(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each key's ranges of consecutive snapshots as ``first`` and ``last`` positions."""
        bounds = self.presence(df, keys).selectExpr(
            *keys,
            "filter(seen, (place, i) -> NOT get(seen, i - 1) <=> place - 1) AS first",
            "filter(seen, (place, i) -> NOT get(seen, i + 1) <=> place + 1) AS last",
        )
        return bounds.select(*keys, F.inline(F.arrays_zip("first", "last")))

    def carried_to(self, runs: "Timeline", df: DataFrame) -> DataFrame:
        """Forward-fill each snapshot to the runs where it was current, with the run as ``batch_id``."""
        runs_by_version = [
            [run for run in runs.batch_ids if self.in_force_at(run) == version]
            for version in self.batch_ids
        ]
        required_versions = [
            version
            for version, run_ids in zip(self.batch_ids, runs_by_version)
            if run_ids
        ]
        matching_runs = F.get(
            F.lit(runs_by_version).cast("array<array<string>>"), self.position()
        )
        return df.filter(F.col("batch_id").isin(required_versions)).withColumn(
            "batch_id", F.explode(matching_runs)
        )

    def _array(self) -> Column:
        return F.lit(list(self.batch_ids)).cast("array<string>")
