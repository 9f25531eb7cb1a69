"""Corpus stages: each takes all documents that are left and returns them, filtered or shortened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gazetteer.llm.decontamination import contamination
from gazetteer.llm.near_duplicates import near_duplicates
from gazetteer.llm.packing import pack_documents
from gazetteer.llm.passages import cut_passages, repeated_passages
from gazetteer.llm.tokens import tokenizer_path
from gazetteer.llm.toxicity import score_toxicity, train_toxicity
from gazetteer.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; the labels of ``folder`` train the model."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs.select("text", F.struct(*docs.columns).alias("row")), model)
    return scored.where("predicted = 0").select("row.*")


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the texts in ``found`` (doc_id, text_hash)."""
    found = found.select(F.col("doc_id").alias("_of"), F.col("text_hash").alias("_hash"))
    return docs.join(found, docs.doc_id.eqNullSafe(found["_of"]) & (F.xxhash64(docs.text) == found["_hash"]), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest doc_id of each near-duplicate class.

    Rows without a doc_id come last; equal rows stay or go together.
    """
    return _without(docs, near_duplicates(docs).where("not first"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document holds; every document stays, if shorter."""
    return cut_passages(docs, repeated_passages(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats the benchmark of ``folder``."""
    return _without(docs, contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences of at most 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))
