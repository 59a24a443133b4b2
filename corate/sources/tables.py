"""Readers for input tables stored as ``<folder>/<name>.parquet``, either a single file or a folder of files."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corate.sources import filesystem, schemas


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return filesystem.exists(spark, filesystem.join_uri(folder, f"{name}.parquet"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of ``schemas.INPUT_TABLES`` with its declared schema."""
    path = filesystem.join_uri(filesystem.escape_glob(folder), f"{name}.parquet")
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(schemas.INPUT_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a plain path to a single file, but accepts a glob that matches it.
    return reader.parquet(
        filesystem.join_uri(filesystem.escape_glob(folder), f"{{{name}}}.parquet")
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting Python workers as a plain list would."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
