"""Turn raw documents into a training corpus, in five stages.

Each stage works on all documents the one before kept. Between stages they are
written as Parquet to the session's shared checkpoint folder, so a lost executor
never sends work back to an earlier stage; what a stage no longer needs is deleted.

Stages that pick documents number the rows and tell them apart by that number. So
documents may lack a doc_id or share one, and may have any other columns.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiltie.llm.decontaminate import without_leaks
from kiltie.llm.importance_sample import importance_sample
from kiltie.llm.secret_scan import redact_secrets
from kiltie.llm.simhash import near_duplicates
from kiltie.llm.source_mixing import mix_documents
from kiltie.session import remove_table, saved, temporary_tables, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _free(name: str, taken: Collection[str]) -> str:
    """`name`, with underscores in front until no column of `taken` has it; Spark ignores case."""
    taken = {t.lower() for t in taken}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number of its own for each row, stored so that it never changes, and that column's name."""
    row = _free("_row", docs.columns)
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws as like those labelled good."""
    rows, row = _numbered(docs)
    drawn = importance_sample(rows, _table(spark, sf_dir, "labels"), ids=("doc_id", row)).where("kept").select(row)
    return rows.join(drawn, row, "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one row: that with the smallest doc_id, if any has one."""
    rows, row = _numbered(docs)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle=3, max_bits=2).select(
        F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = rows.select("doc_id", row).join(groups, row).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first")[row].alias(row)), row, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Only the text decides, so rows are told apart by a hash of it and need no number.
    """
    row = _free("_row", docs.columns)
    rows = docs.withColumn(row, F.xxhash64("text"))
    return without_leaks(rows, _table(spark, sf_dir, "benchmark"), row).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix uses it, which may be never.

    Adds what the mix knows of it (see mix_documents), and `copy`, which counts from
    1. A column whose name a document column has gets an underscore in front.
    """
    mixed = mix_documents(docs, _table(spark, sf_dir, "labels")).where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return mixed.select("document.*", *[F.col(c).alias(_free(c, docs.columns)) for c in mixed.columns if c != "document"])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made from the documents table in `sf_dir`."""
    docs, before = _table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = work_dir(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_table(spark, before)
        before = path
    return docs
