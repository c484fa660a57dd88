"""From raw documents to encoded training text, in five stages.

Each stage is a function of (spark, documents, folder) whose result is written
to the shared folder and read by the next one. The first four return documents
in all their columns; the last one returns their pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklens.llm import jobs, minhash, mixing, personal_data, pieces, quality
from worklens.llm.groups import written


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality, by a classifier fitted on the folder's labels."""
    return quality.good_documents(documents, jobs.quality_model(spark, folder), jobs.GOOD_SCORE)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(documents)


def redact(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without personal data."""
    return personal_data.redact_personal_data(documents)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in the target weights, some of them repeated."""
    return mixing.mixed_documents(documents)


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces, and the texts that they decode to."""
    model = jobs.vocabulary()
    return pieces.decode_documents(pieces.encode_documents(documents, model), model)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", redact),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of the folder."""
    documents = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), f"corpus-{name.replace(' ', '-')}")
    return documents
