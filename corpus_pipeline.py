"""From raw documents to a training mix, in five stored stages.

Each stage is a function of (spark, docs, tables folder) that returns the documents it keeps, with
the columns it got. ``run`` applies all of them and stores each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.common import read_table, stored, without_ids
from stratus.llm.decontaminate import benchmark_leaks, without_leaks
from stratus.llm.line_dedup import without_repeats
from stratus.llm.minhash_dedup import near_duplicates
from stratus.llm.mixing import mix_sources
from stratus.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; rows without an id stay."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return without_ids(docs, stored(score_toxicity(docs, model).filter("predicted = 1").select("doc_id"), "toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs; a document that loses every line goes."""
    freed = without_repeats(docs)
    emptied = (F.col("n_deleted") > 0) & (F.trim("text") == "")
    fresh = freed.filter(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        fresh = fresh.withColumn("n_chars", F.when(F.col("n_deleted") > 0, F.length("text")).otherwise(F.col("n_chars"))
                                 .cast(docs.schema["n_chars"].dataType))
    return fresh.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_ids(docs, stored(near_duplicates(docs).filter("NOT kept").select("doc_id"), "copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return without_leaks(docs, benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def draw_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics reach their target shares."""
    return mix_sources(docs).filter("kept").drop("kept")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", draw_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is stored."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
