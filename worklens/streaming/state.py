"""State that a stream adds to batch by batch and reads from few files.

Each batch writes a block of its own. When a batch completes a group of
``MERGED`` blocks, they are merged into one of the next level, and so on. Any
number of batches is then covered by a few blocks of each level, and every row
is rewritten once a level. Which blocks exist follows from the batch's number
alone: a batch that runs again after a failure writes the same ones anew, and
nothing has to be looked up after a restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MERGED = 8


def covering_blocks(batches: int) -> list[tuple[int, int]]:
    """(level, number) of the blocks that hold the first so many batches, oldest first."""
    found, start, level = [], 0, 0
    while MERGED ** (level + 1) <= batches:
        level += 1
    for size in (MERGED**x for x in range(level, -1, -1)):
        while batches - start >= size:
            found.append((level, start // size))
            start += size
        level -= 1
    return found


class State:
    """Rows of one schema plus the number of the batch that wrote them, in column ``batch``.

    ``merge`` may leave out rows of several batches that later ones replace.
    """

    def __init__(self, folder: str, schema: StructType, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 partition_by: str | None = None):
        self.folder = folder
        self.schema = StructType([*schema.fields, StructField("batch", LongType())])
        self.merge = merge
        self.partition_by = partition_by

    def _path(self, level: int, number: int) -> str:
        return f"{self.folder}/level={level}/block={number}"

    def _read(self, spark: SparkSession, blocks: list[tuple[int, int]]) -> DataFrame:
        if not blocks:
            return spark.createDataFrame([], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*(self._path(*block) for block in blocks)).select(*self.schema.names)

    def _write(self, rows: DataFrame, level: int, number: int) -> None:
        writer = rows.select(*self.schema.names).write.mode("overwrite")
        (writer.partitionBy(self.partition_by) if self.partition_by else writer).parquet(self._path(level, number))

    def before(self, spark: SparkSession, batch: int) -> DataFrame:
        """The rows of all batches before this one."""
        return self._read(spark, covering_blocks(batch))

    def only(self, spark: SparkSession, batch: int) -> DataFrame:
        """The rows that one batch wrote."""
        return self._read(spark, [(0, batch)])

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Write a batch's rows and return them as written."""
        self._write(rows.withColumn("batch", F.lit(batch).cast("long")), 0, batch)
        return self.only(rows.sparkSession, batch)

    def compact(self, spark: SparkSession, batch: int) -> None:
        """Merge the groups of blocks that this batch completes."""
        level, done = 1, batch + 1
        while done % MERGED**level == 0:
            last = done // MERGED ** (level - 1)
            self._write(self.merge(self._read(spark, [(level - 1, number) for number in range(last - MERGED, last)])), level, done // MERGED**level - 1)
            level += 1
