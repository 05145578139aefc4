"""Turn raw documents into a training mix, one stored stage after another.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept. Run it as
`python corpus_pipeline.py TABLES_DIR OUTPUT_DIR`.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from salesboard.llm.decontamination import find_benchmark_overlap
from salesboard.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, held_out, source_domain
from salesboard.llm.mixing import mix_sources
from salesboard.llm.pii import mask_pii
from salesboard.llm.similarity import near_duplicates
from salesboard.llm.toxicity import score_toxicity, train_toxicity
from salesboard.sources.storage import run_token, work_path

TOXIC_FROM = 0.3


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id"))
    scored = score_toxicity(docs, train_toxicity(docs, labels), into="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that are wholly alike."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs.doc_id.eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(dropped, same, "left_anti").distinct()


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole shorter item, with a benchmark."""
    found = find_benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs.doc_id.eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(dropped, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; no document goes."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; `epoch` tells the passes of a repeated document apart."""
    return mix_sources(docs.withColumn("domain", source_domain()), MIX_LEVELS, MIX_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared work folder and read again."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), work_path(spark, "corpus", f"{run_token()}-{uuid.uuid4().hex[:8]}")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
