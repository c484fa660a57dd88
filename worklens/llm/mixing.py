"""Mixing documents of several sources to target weights by systematic sampling.

Within a source, every document has the same expected number of copies, the
source's target over its size. Documents stand in a line sorted by size, the
expected copies are summed along it from one random offset, and a document is
emitted once for every whole number its step crosses. Since neighbours in the
line have similar sizes, the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.groups import written

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Most copies of a source's words.
MOST_COPIES = 2
#: Documents of a source and size class are spread over so many stretches of the line.
STRETCHES = 32


def count_words(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source, from one row per source with columns origin and source_size.

    Sources in order of ``origin`` weigh 5, 2, 1, repeating, and share 150 % of
    all words. No target exceeds twice its source's size; what is left over
    goes to the others by weight. Sorted by how soon they reach that limit, a
    source is full if its limit is no more than its part of what remains.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy("reach", "origin")
    number = F.row_number().over(Window.orderBy("origin")) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * MOST_COPIES
    budget = F.sum("source_size").over(everything) * SHARE
    ranked = (
        sizes.withColumn("weight", weight).withColumn("reach", limit / F.col("weight"))
        .withColumn("budget", budget)
        .withColumn("before", F.sum(limit).over(by_limit) - limit)
        .withColumn("after", F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight"))
        .withColumn("full", F.col("budget") - F.col("before") >= F.col("reach") * F.col("after"))
    )
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), limit)).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), limit.cast("double")).otherwise(left * F.col("weight") / open_weight)
    return ranked.select("origin", "source_size", target.alias("target"))


def _with_copies(documents: DataFrame, seed: int) -> DataFrame:
    """Each document's columns as ``row``, with _size, _source_size, _target and _copies."""
    # A source's name with a leading 0, or 1 without one, sorts sources by code point with null last.
    rows = (
        documents.select(
            F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"), "doc_id", count_words(F.col("text")).alias("_size"),
            F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")).alias("_origin"))
        .withColumn("_class", F.floor(4 * F.log2(F.col("_size") + 1)))
        .withColumn("_stretch", F.pmod(F.xxhash64("doc_id"), F.lit(STRETCHES))))
    place = ["_origin", "_class", "_stretch"]
    stretches = written(rows.groupBy(*place).agg(F.count("*").alias("n"), F.sum("_size").alias("words")), "stretches")
    along = Window.partitionBy("_origin").orderBy("_class", "_stretch")
    starts = stretches.select(*place, (F.sum("n").over(along) - F.col("n")).alias("_start"))
    targets = source_targets(
        stretches.groupBy(F.col("_origin").alias("origin")).agg(F.sum("words").alias("source_size"))
    ).toDF("_origin", "_source_size", "_target")

    offset = F.pmod(F.xxhash64("_origin", F.lit(seed)), F.lit(1024)) / 1024
    rate = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    before = F.col("_start") + F.row_number().over(Window.partitionBy(*place).orderBy("_size", "doc_id")) - 1
    copies = F.floor((F.col("_before") + 1) * rate + offset) - F.floor(F.col("_before") * rate + offset)
    return (
        rows.join(starts.join(targets, "_origin"), place)
        .withColumn("_before", before)
        .withColumn("_copies", F.least(copies, F.ceil(rate)).cast("long")))


def mix_sources(documents: DataFrame, seed: int = 1) -> DataFrame:
    """How many copies of each document the mix takes.

    Reads doc_id, text and source; other columns play no part. Returns one row
    per input row: doc_id, size (words), source_size, target (words, of the
    source) and copies. A null source is a source of its own, the last one.
    Texts without words have size 0. Rows may repeat; each is a document. The
    result is the same on every run with the same seed. An empty table gives
    an empty result.
    """
    return _with_copies(documents.select("doc_id", "text", "source"), seed).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), F.col("_copies").alias("copies"))


def mixed_documents(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, in all its own columns."""
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))
    return _with_copies(documents, seed).filter("_copies > 0").withColumn("_copy", copies).select("row.*")
