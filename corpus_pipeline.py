"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gazetteer.llm import corpus
from gazetteer.sources.tables import new_output_folder, read_table

STAGES = [
    ("toxicity", corpus.drop_toxic),
    ("near_duplicates", corpus.drop_near_duplicates),
    ("repeated_passages", corpus.cut_repeated_passages),
    ("decontamination", corpus.drop_contaminated),
    ("packing", corpus.pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage reads what the one before has written."""
    docs, out = read_table(spark, folder, "documents"), new_output_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
