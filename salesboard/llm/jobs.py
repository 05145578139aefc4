"""The jobs of this subpackage over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesboard.llm.decontamination import find_benchmark_overlap
from salesboard.llm.embeddings import near_vectors
from salesboard.llm.filter_audit import REPEATED, audit_filters, failure_counts, text_filters
from salesboard.llm.html_text import extract_text
from salesboard.llm.language import predict_language, train_language_model
from salesboard.llm.line_dedup import remove_repeated_lines
from salesboard.llm.mixing import mix_sources
from salesboard.llm.pii import find_pii
from salesboard.llm.scoring import score_documents, train_word_model
from salesboard.llm.similarity import near_duplicates
from salesboard.llm.toxicity import score_toxicity, train_toxicity
from salesboard.llm.vector_codes import encode_vectors
from salesboard.llm.warc import read_records, write_archives
from salesboard.sources.storage import run_token, work_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of each kind, and where all spans stand."""
    found = find_pii(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("pii", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in basic),
        F.sha2(listed(F.filter("pii", lambda s: s.kind.isin(*basic))), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words stand in a window of ten words of a benchmark item."""
    found = find_benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def held_out(doc_id: Column | str) -> Column:
    """Every fourth document by its id's checksum is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that never learns from held-out documents."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_toxicity(documents, _table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    return score_toxicity(documents, model, into="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates: word 5-grams with a Jaccard similarity of 0.8 or more."""
    return near_duplicates(_table(spark, tables_dir, "documents")).drop("text_hash")


#: How much of the training mix each branch of the source tree gets, among its siblings.
MIX_WEIGHTS = {"domain": {"web": 0.6, "curated": 0.4}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}
MIX_LEVELS = ("domain", "lang", "source")


def source_domain() -> Column:
    """The first ten numbered sources are crawls of the open web, the others are curated."""
    return F.when(F.expr("try_cast(regexp_extract(source, '([0-9]{1,9})$', 1) as int)") < 10, "web").otherwise("curated")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the training mix takes, and in which pass, as many tokens as the corpus holds."""
    documents = _table(spark, tables_dir, "documents").withColumn("domain", source_domain())
    return mix_sources(documents, MIX_LEVELS, MIX_WEIGHTS).select("doc_id", *MIX_LEVELS, "n_chars", "epoch")


def word_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's words are from their neighbours, by a model of the same corpus."""
    documents = _table(spark, tables_dir, "documents")
    return score_documents(documents, train_word_model(documents))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines and passages that an earlier document already has."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives to the shared work folder, and report what they hold."""
    folder = work_path(spark, "archives", run_token())
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_records(spark, folder).select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to others of its label with a cosine of 0.98 or more, and its group."""
    return near_vectors(_table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never learns from held-out documents."""
    documents = _table(spark, tables_dir, "documents")
    model = train_language_model(documents.where(~held_out("doc_id")).select("text", "lang"))
    return predict_language(documents.select("doc_id", "text"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as sixteen one-byte codes, with what the codes lose."""
    return encode_vectors(_table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove in every order, for each language."""
    filters = {**text_filters(F.col("text")), "E": REPEATED}
    counts = failure_counts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), filters, "lang")
    return audit_filters(counts, list(filters))
