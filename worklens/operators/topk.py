"""Top-k rows per key.

``row_number() <= k`` over a window partitioned by the key. Spark plans this
with a partial ``WindowGroupLimit`` ahead of the shuffle, so at most k rows per
key leave each map task even when one key holds a third of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each key group in ``order``, with a 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k)
              .withColumn(rank_col, F.col(rank_col).cast("int")))
