"""Runnable jobs: each takes (spark, folder) and covers the whole tables of that folder.

A folder holds one ``<table>.parquet`` per table. The jobs read documents
(doc_id, text, source), labels (doc_id, quality), embeddings (vec_id,
embedding, label) and conversations (conv_id, turn, role, text), run an
operator with its production parameters and return its results as a row per
document, vector, match or conversation. Character spans, labels and texts are
summed up in strings and digests, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import chat, conversation_repair, decontamination, language_model, licenses, minhash, mixing, near_vectors, personal_data, pieces, quality, top_matches

#: Score from which a document counts as good.
GOOD_SCORE = 0.3
#: Every how many vectors is a query of the search, which returns so many matches.
QUERY_EVERY, MATCHES = 50, 5
#: A model of this name in the folder that TOKENIZER_DIR names encodes documents.
PIECE_MODEL = "piece_bpe_32k.model"
#: Kinds of personal data in the digest of spans.
PLAIN_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(parts: int) -> Column:
    """Whether a document is one of the ``parts``-th part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def vocabulary() -> pieces.Vocabulary:
    """The pieces of the public model in the tokenizer folder."""
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def quality_model(spark: SparkSession, folder: str) -> quality.Classifier:
    """A classifier fitted on four fifths of the documents."""
    return quality.train(read(spark, folder, "documents"), read(spark, folder, "labels"), ~held_out(5))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents, and which document of each is kept."""
    return minhash.near_duplicates(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces, and its text decoded from them."""
    model = vocabulary()
    return pieces.decode_documents(pieces.encode_documents(read(spark, folder, "documents"), model), model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and whether it counts as good."""
    scored = quality.score_quality(read(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of vectors with one label."""
    return near_vectors.near_vectors(read(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document."""
    return mixing.mix_sources(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Number, first and last place of license phrases, and all licenses a document states."""
    phrases = F.filter("statements", lambda x: x["phrase"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    places = F.transform(phrases, lambda x: x["first_word"])
    return licenses.find_licenses(read(spark, folder, "documents")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("statements")).alias("labels"),
        F.coalesce(F.array_max(F.transform("statements", lambda x: x["score"])), F.lit(0.0)).alias("score"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a language model of nine tenths of the documents."""
    scored = language_model.score_texts(read(spark, folder, "documents"), ~held_out(10))
    return scored.select("doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of personal data in each document."""
    joined = lambda found: F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("spans", lambda x: x["kind"].isin(*PLAIN_KINDS))
    return personal_data.find_personal_data(read(spark, folder, "documents")).select(
        "doc_id", *map(count, PLAIN_KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_matches.top_matches(read(spark, folder, "embeddings"), F.col("id") % QUERY_EVERY == 0, MATCHES)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, and digests of what is read back from the result."""
    turns = conversations.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("content"))
    read_back = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (
        chat.format_conversations(turns)
        .withColumn("turns", chat.read_turns(F.col("formatted")))
        .withColumn("learned", chat.read_learned(F.col("formatted"), F.col("loss")))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.concat_ws("", read_back), 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.length("formatted").cast("long").alias("formatted_chars")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and a digest of those items."""
    words = F.transform("spans", lambda x: (x["last_word"] - x["first_word"] + 1).cast("long"))
    n_hit = F.aggregate(words, F.lit(0).cast("long"), lambda total, x: total + x)
    return decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The faults of each conversation, its cheapest repair and a digest of the repaired turns."""
    repairs = conversation_repair.repair_conversations(turns, conversations)
    digests = conversation_repair.conversation_digests(conversation_repair.repaired_turns(turns, repairs))
    return repairs.join(digests, "conv_id", "left").select(
        *repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
