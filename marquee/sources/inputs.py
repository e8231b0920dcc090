"""Batch and streaming readers for the input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from marquee.sources.schemas import INPUT_SCHEMAS

# Maximum files per micro-batch, so that a backlog is processed in restartable steps.
FILES_PER_BATCH = 1000

_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


def read_files(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON or CSV files with the schema of the input called ``name``.

    A record that does not match the schema fails the job instead of being parsed as nulls.
    """
    options = _FORMAT_OPTIONS.get(file_format, {})
    return (
        spark.read.format(file_format)
        .schema(INPUT_SCHEMAS[name])
        .options(**options)
        .load(path)
    )


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/NAME.parquet``, which may be one file or a folder of files."""
    return read_files(spark, f"{folder}/{name}.parquet", name)


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several inputs from the same folder."""
    return [read_input(spark, folder, name) for name in names]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the column ``line``, using line feed (LF) as the only line separator."""
    return spark.read.schema("line string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read ``folder/NAME.parquet`` as a file stream."""
    # A file stream requires a directory or a glob; using a glob lets the name match a single file too.
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(INPUT_SCHEMAS[name])
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a folder of text files into the column ``line``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(path, lineSep="\n", recursiveFileLookup=True)
        .toDF("line")
    )
