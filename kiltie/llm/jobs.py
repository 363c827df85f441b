"""Jobs over stored tables: each takes a session and the folder of `{name}.parquet` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiltie.llm.decision_lists import judge_quality
from kiltie.llm.decontaminate import benchmark_leaks
from kiltie.llm.importance_sample import importance_sample
from kiltie.llm.language_model import every_tenth, score_texts
from kiltie.llm.page_text import main_text
from kiltie.llm.personal_data import personal_data_report
from kiltie.llm.repeated_passages import remove_repeated_passages
from kiltie.llm.secret_scan import secret_report
from kiltie.llm.simhash import near_duplicates
from kiltie.llm.source_mixing import mix_sources
from kiltie.llm.warc import read_archive, write_archive
from kiltie.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the passage of each."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log probability under a language model that has not seen a tenth of them."""
    return score_texts(_table(spark, folder, "documents"), every_tenth())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good."""
    return importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secret_report(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each stored web page."""
    return main_text(_table(spark, folder, "pages"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC files in a new shared folder, and list what they hold."""
    archive = work_dir(spark, "archive")
    write_archive(_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive, with_html=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and the verdict of rules learned from labels."""
    return judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier ones hold."""
    return remove_repeated_passages(_table(spark, folder, "documents"), window=50)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document for the corpus to reach its domain targets."""
    return mix_sources(_table(spark, folder, "documents"), _table(spark, folder, "labels")).withColumn(
        "rate", F.round("rate", 6))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data_report(_table(spark, folder, "documents"))
