"""Parquet-backed store of the seven tables.

A table lives at `{root}/{name}.parquet` (a file or a folder of part files). A
store may sit on top of a read-only base folder: reads see the base rows plus
everything appended to the writable folder, and appends only ever add files to
the writable folder. Appends are the only write; nothing stored is updated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiltie import schemas


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists in the file system Spark itself would read it from."""
    sc = spark.sparkContext
    location = sc._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(sc._jsc.hadoopConfiguration()).exists(location)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a missing table is an error."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"table {name} is missing: {path}")
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


class Store:
    """The tables of one store: `base` is read-only, `root` takes appends."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None,
                 base_tables: tuple[str, ...] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.base_tables = base_tables

    def own_table(self, name: str) -> DataFrame:
        """Only the rows appended to this store's own folder; none before the first append."""
        if not path_exists(self.spark, f"{self.root}/{name}.parquet"):
            return self.spark.createDataFrame([], schemas.TABLES[name])
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        df = self.own_table(name)
        if self.base and (self.base_tables is None or name in self.base_tables):
            df = read_table(self.spark, self.base, name).unionByName(df)
        return df

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows (already checked by the loader) in the table's column order."""
        schema = schemas.TABLES[name]
        out = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        writer = out.write.mode("append")
        if name == "responses":
            writer = writer.partitionBy("kind")
        writer.parquet(f"{self.root}/{name}.parquet")


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables of one folder, in the order named."""
    return [read_table(spark, root, n) for n in names]
