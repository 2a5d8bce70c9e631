"""Skew handling for hot keys, which would overload a single task under hash partitioning.

Hashing entire rows does not help when they are exact duplicates. Duplicate rows of a hot key are therefore
pre-aggregated before any shuffle, then expanded and numbered where every copy is needed. Only DataFrame
functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailkeeper.llm.runtime import materialise

# A hot key must exceed 1 / MOST_FLOODS of the table's total size, which bounds the broadcast of 64-bit key hashes.
MOST_FLOODS = 1 << 20


class SkewedKeys:
    """Detect hot keys in `rows`: `keys` shared by multiple rows whose combined `size` exceeds `most`.

    The detection pass also computes the `total` size. Without hot keys, no further scan or shuffle is needed.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], most: int, size: Column | int = 1
    ):
        self._rows = rows.select(
            F.struct("*").alias("row"),
            F.xxhash64(*keys).alias("key"),
            F.lit(size).cast("bigint").alias("size"),
        )
        key_stats = self._rows.groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        duplicate_key_size = F.when(F.col("rows") > 1, F.col("size"))
        self.total, max_size = (
            value or 0
            for value in key_stats.select(
                F.sum("size"), F.max(duplicate_key_size)
            ).first()
        )
        self._most = max(most, self.total // MOST_FLOODS)
        self._keys = (
            materialise(key_stats.filter(duplicate_key_size > self._most).select("key"))
            if max_size > self._most
            else None
        )

    def merged(self) -> DataFrame:
        """Deduplicate the rows with hot keys and return all other rows unchanged."""
        if self._keys is None:
            return self._rows.select("row.*")
        return self._usual().select("row.*").union(self._counted().select("row.*"))

    def salted(self, salt_col: str) -> DataFrame:
        """Return all rows with a `salt_col` column that distinguishes hot-key rows, independent of row order.

        The salt is null for all other rows, so including it in a multi-column hash does not change their hash.
        """
        unsalted_cols = ["row.*", F.lit(None).cast("bigint").alias(salt_col)]
        if self._keys is None:
            return self._rows.select(unsalted_cols)
        rows_per_chunk = F.greatest(
            F.floor(self._most / F.greatest("size", F.lit(1))), F.lit(1)
        )
        chunks = self._counted().withColumn(
            "first", F.explode(F.sequence(F.lit(0), F.col("count") - 1, rows_per_chunk))
        )
        # An explicit partition count stops AQE from coalescing the chunks, which look small until exploded.
        num_partitions = int(
            chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        copy_index = F.explode(
            F.sequence("first", F.least(F.col("first") + rows_per_chunk, "count") - 1)
        )
        expanded = chunks.repartition(num_partitions, "row", "first").withColumn(
            "number", copy_index
        )
        return (
            self._usual()
            .select(unsalted_cols)
            .union(expanded.select("row.*", F.xxhash64("row", "number")))
        )

    def _usual(self) -> DataFrame:
        return self._rows.join(F.broadcast(self._keys), "key", "left_anti")

    def _counted(self) -> DataFrame:
        return (
            self._rows.join(F.broadcast(self._keys), "key", "left_semi")
            .groupBy("row", "size")
            .count()
        )
