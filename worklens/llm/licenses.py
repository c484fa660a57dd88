"""License statements in texts by diagonal voting.

Every two-word run of a text is looked up among those of the templates. A run
at position p that a template has at position q votes for the diagonal p - q.
A phrase is present where one diagonal has all its runs. For the longer
notices, a diagonal is merged with the next few, so that a word more or less
doesn't break a match, and the merged span is verified by the share of the
notice's different runs that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm.words import PLAIN, hash_runs, hash_words, slices

RUN_WORDS = 2
#: Phrases that name a license, with its label.
PHRASES = (
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
)
#: Sentences of license notices, matched approximately.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("licensed under cc by", "cc-by"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
)
#: A merged span reaches over so many diagonals after its first one.
DRIFT = 3
#: Share of a notice's different runs that a merged span has to hold.
LEAST_SHARE = 0.75


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, row of each, bounds) of the two-word runs; a text with one word has none."""
    words = hash_words(texts, PLAIN)
    runs = hash_runs(words, RUN_WORDS)
    counts = np.diff(words.bounds)
    rows = np.repeat(np.arange(len(texts)), np.diff(runs.bounds))
    return np.where(counts[rows] < RUN_WORDS, 0, runs.hashes.view(np.int64)), rows, runs.bounds


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of each text, and one with run 0 and the number of words for each text."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            part = batch.slice(start, end - start)
            runs, rows, bounds = _runs(part.column("text"))
            words = np.diff(hash_words(part.column("text"), PLAIN).bounds)
            every = np.arange(len(part))
            order = pa.array(np.concatenate([every, rows]))
            yield pa.RecordBatch.from_arrays([
                part.column("row").take(order), part.column("doc_id").take(order),
                pa.array(np.concatenate([np.zeros(len(every), np.int64), runs])),
                pa.array(np.concatenate([words, np.arange(len(runs)) - bounds[rows]])),
            ], ["row", "doc_id", "run", "position"])


def _templates(spark: SparkSession) -> DataFrame:
    """(run, template, at, runs, words, label, phrase) for each run of each template, and run 0 for texts as such."""
    rows = [(0, -1, 0, 1, 0, "", False)]
    for number, (text, label) in enumerate(PHRASES + NOTICES):
        runs = _runs(pa.array([text]))[0].tolist()
        rows += [(run, number, at, len(runs), len(runs) + RUN_WORDS - 1, label, number < len(PHRASES)) for at, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template int, at int, runs int, words int, label string, phrase boolean")


def find_licenses(documents: DataFrame) -> DataFrame:
    """License statements in each text.

    Reads doc_id and text; other columns play no part. Words are runs of
    letters, digits and non-ASCII characters; A-Z count as a-z. Returns one row
    per input row: doc_id, n_words and statements (label, phrase, first and last
    word, score). ``phrase`` is true for the exact phrases, of which every
    place is listed; the score is the share of the template found. A null text
    has no words. An empty table gives an empty result.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(_positions, "row long, doc_id long, run long, position long").join(
        F.broadcast(_templates(documents.sparkSession)), "run")
    template = ["row", "doc_id", "template", "runs", "words", "label", "phrase"]
    diagonals = found.groupBy(*template, (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("places"), F.min("position").alias("low"), F.max("position").alias("high"))
    # A notice has few runs, so the places are few, however often a text repeats them.
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    near = by_diagonal.rangeBetween(0, DRIFT)
    places = F.when(F.col("phrase"), F.size("places")).otherwise(F.size(F.array_distinct(F.flatten(F.collect_list("places").over(near)))))
    merged = lambda value, name: F.when(F.col("phrase"), F.col(name)).otherwise(value.over(near)).alias(name)
    share = F.col("places") / F.col("runs")
    sure = (F.col("template") >= 0) & F.when(F.col("phrase"), share == 1).otherwise(share >= LEAST_SHARE)
    # Spans that begin within DRIFT words of the one before them are the same statement, which the best of them stands for.
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("phrase"), 0).otherwise(DRIFT), F.lit(True))
    best = lambda name: F.max_by(name, F.struct("places", -F.col("diagonal"))).alias(name)
    spans = (
        diagonals.select(*template, "diagonal", places.alias("places"), merged(F.min("low"), "low"), merged(F.max("high"), "high"))
        .filter(sure | (F.col("template") < 0))
        .withColumn("span", F.sum(F.when(apart, 1).otherwise(0)).over(by_diagonal)).groupBy(*template, "span")
        .agg(best("low"), best("high"), F.max("places").alias("places")))
    statement = F.struct("label", "phrase", F.col("low").alias("first_word"), (F.col("high") + 1).alias("last_word"), share.alias("score"))
    return (
        spans.groupBy("row", "doc_id")
        .agg(F.max(F.when(F.col("template") < 0, F.col("high"))).alias("n_words"),
             F.sort_array(F.collect_list(F.when(sure, statement))).alias("statements"))
        .drop("row"))
