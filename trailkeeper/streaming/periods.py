"""Tables partitioned by event time, so that the cost of a micro-batch scales with the batch size."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeeper.functions.times import floor_time, time_literal
from trailkeeper.sources.table import WriteStep, Table, get_partition_value

Periods = Collection[datetime | None]

# Number of partial aggregates in one period and level that triggers compaction into the next level.
COMPACTION_THRESHOLD = 8

# Approximate number of a period's rows per task, and therefore per output file.
ROWS_PER_BUCKET = 250_000


class PeriodTable:
    """A table at `path`, partitioned into periods of length `width`. Null timestamps get their own partition.

    Choose `width` so that a period is cheap to rewrite. It must not change once the table is created.
    """

    def __init__(
        self, spark: SparkSession, path: str, width: timedelta = timedelta(days=1)
    ):
        self.table = Table(spark, path, partition_by=["period"])
        self.width = width

    def beside(self, name: str) -> "PeriodTable":
        """Return an auxiliary table for job state, stored in a subfolder and using the same period width."""
        return PeriodTable(self.table.spark, f"{self.table.path}/{name}", self.width)

    def create(
        self,
        template_df: DataFrame,
        event_time: Column | str,
        summary_sql: str | None = None,
    ) -> "PeriodTable":
        """Create the table with the columns of `template_df` if it does not exist.

        `summary_sql` merges the partial aggregates in `{rows}` into final rows with the same columns. It is stored
        in the table metadata and applied on every read. Use `merge` to write to such a table.
        """
        if summary_sql:
            self.table.partition_by, template_df = [
                "period",
                "level",
            ], template_df.withColumn("level", F.lit(0))
        self.table.layout = self.with_period(
            template_df, event_time
        ).schema.toNullable()
        period_seconds = self.width.total_seconds()
        if not self.table.exists():
            self.table.commit(
                progress={"period_seconds": period_seconds, "summary": summary_sql}
            )
        if self.table.version().progress.get("period_seconds") != period_seconds:
            raise ValueError(
                f"the table at {self.table.path} has periods of another length"
            )
        if self._summary != summary_sql:
            raise ValueError(f"the table at {self.table.path} holds another summary")
        return self

    def with_period(self, df: DataFrame, event_time: Column | str) -> DataFrame:
        return df.withColumn("period", floor_time(event_time, self.width))

    def within(
        self, df: DataFrame, event_time: Column | str, periods: Periods
    ) -> DataFrame:
        """Filter to rows whose `event_time` is not null and falls in one of `periods`."""
        return df.filter(
            floor_time(event_time, self.width).isin(*map(time_literal, periods))
        )

    def periods_of(
        self, df: DataFrame, event_time: Column | str
    ) -> set[datetime | None]:
        """Collect the distinct periods in `df`. The result size is bounded by the time range, not the row count."""
        return {
            period
            for [period] in self.with_period(df, event_time)
            .select("period")
            .distinct()
            .collect()
        }

    def sizes_of(
        self, df: DataFrame, event_time: Column | str
    ) -> dict[datetime | None, int]:
        """Return the row count for each period in `df`."""
        return dict(
            self.with_period(df, event_time).groupBy("period").count().collect()
        )

    def bucket(
        self,
        row_counts: Mapping[datetime | None, int],
        event_time: Column | str,
        keys: Collection[str],
    ) -> Column:
        """Return a bucket ID hashed from the period, salted by `keys` where `row_counts` exceeds `ROWS_PER_BUCKET`."""
        period = floor_time(event_time, self.width)
        num_buckets = F.lit(1)
        if bucket_counts := {
            start: size // ROWS_PER_BUCKET + 1
            for start, size in row_counts.items()
            if size > ROWS_PER_BUCKET
        }:
            period_hashes = F.array(
                *(F.xxhash64(time_literal(start)) for start in bucket_counts)
            )
            num_buckets = F.coalesce(
                F.map_from_arrays(period_hashes, F.lit(list(bucket_counts.values())))[
                    F.xxhash64(period)
                ],
                num_buckets,
            )
        return F.hash(period, F.pmod(F.xxhash64(*keys), num_buckets))

    def stored_periods(self) -> set[datetime | None]:
        period_starts = {
            get_partition_value(folder, "period") for folder in self.table.folders()
        }
        return {start and datetime.fromisoformat(start) for start in period_starts}

    def read(self, periods: Periods | None = None) -> DataFrame:
        """Read the whole table, or only the given `periods`."""
        df = self.table.read(
            None if periods is None else self.table.folders(period=periods)
        ).drop("period")
        return self._combine(df.drop("level")) if self._summary else df

    def replace(
        self, df: DataFrame, event_time: Column | str, periods: Periods, step: WriteStep
    ) -> None:
        """Replace the contents of `periods` with `df`. Idempotent per `step`."""
        self.table.once(step).replace(
            self.with_period(df, event_time), self.table.folders(period=periods)
        )

    def merge(self, df: DataFrame, event_time: Column | str, step: WriteStep) -> None:
        """Add the partial aggregates of `df` to their periods. Idempotent per `step`.

        Each period uses tiered compaction: a full level is merged into the next. Write amplification and the
        number of folders to read therefore grow only logarithmically with the number of micro-batches.
        """
        periods = self.periods_of(df, event_time)
        folders_by_partition = defaultdict(list)
        for folder in self.table.folders(period=periods):
            folders_by_partition[
                get_partition_value(folder, "period"),
                int(get_partition_value(folder, "level")),
            ].append(folder)
        level, folders_to_compact = F.lit(0), []
        for period in periods:
            period_key = period and str(period)
            if target_level := next(
                n
                for n in count()
                if len(folders_by_partition[period_key, n]) < COMPACTION_THRESHOLD - 1
            ):
                folders_to_compact += [
                    folder
                    for n in range(target_level)
                    for folder in folders_by_partition[period_key, n]
                ]
                level = F.when(
                    F.col("period").eqNullSafe(time_literal(period)), target_level
                ).otherwise(level)
        if periods:
            merged_df = self._combine(
                df.unionByName(
                    self.table.read(folders_to_compact).drop("period", "level")
                )
            )
            self.table.once(step).replace(
                self.with_period(merged_df, event_time).withColumn("level", level),
                folders_to_compact,
            )

    @property
    def _summary(self) -> str | None:
        return self.table.version().progress.get("summary")

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self._summary, rows=df)
