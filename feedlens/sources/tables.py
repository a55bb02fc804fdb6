"""Readers for the event logs and the experiment export.

Each reader declares its schema, so Parquet column pruning and filter pushdown reach the scan. A
declared column that the files lack would be read as nulls, so the readers compare the names first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedlens.sources.schemas import EXPORT_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raises if the table at ``path`` lacks a declared column, as after a rename; reads one file's footer."""
    found = spark.read.parquet(path).columns
    missing = [name for name in schema.fieldNames() if name not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; it has {', '.join(found)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    check_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one named table with its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def feed_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed log: one row per view or like."""
    return read_table(spark, tables_dir, "feed_actions")


def message_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log: one row per message sent."""
    return read_table(spark, tables_dir, "message_actions")


def experiment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user experiment export, with its leading index column still present."""
    return read_table(spark, tables_dir, "experiment_export")


def read_export_csv(spark: SparkSession, path: str, index_column: bool = True) -> DataFrame:
    """Reads a per-user experiment export written as CSV with a header.

    The export may lead with an unnamed index column; it is read under the declared name
    ``row_index`` so later steps can drop it by name.
    """
    fields = EXPORT_SCHEMA.fields if index_column else EXPORT_SCHEMA.fields[1:]
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("nanValue", "NaN")
        .option("positiveInf", "inf")
        .option("negativeInf", "-inf")
        .schema(T.StructType(fields))
        .csv(path)
    )
