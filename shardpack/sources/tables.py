"""Loading the input tables (Parquet, one directory or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered manifest line: line_id, manifest_path, line_no, line, written_at, ingested_at."""
    return read_table(spark, tables_dir, "manifest_lines")


def file_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per file or directory a URI can name: uri, is_dir, content, modified_at."""
    return read_table(spark, tables_dir, "file_store")


def pack_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per submitted pack command line: request_id, submitted_at, submitted_by, args."""
    return read_table(spark, tables_dir, "pack_requests")


def output_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per path under the pack output roots: path, is_dir, size_bytes, modified_at, text."""
    return read_table(spark, tables_dir, "output_listing")
