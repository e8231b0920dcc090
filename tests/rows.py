"""Helpers for building small test inputs and collecting results as Python values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.sources.schemas import INPUT_SCHEMAS

START = datetime(2025, 6, 22, tzinfo=UTC)
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
_READ_BUFFER = "io.file.buffer.size"


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the start of the test week."""
    return START + timedelta(**offset)


def create_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of input ``name``. Omitted trailing columns are null."""
    schema = INPUT_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_input_df(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_inputs(input_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), input_dir / f"{name}.parquet")
    return str(input_dir)


def append_input_file(input_dir: Path, name: str, rows: Sequence[tuple]) -> None:
    """Add a Parquet file to a streaming input's directory."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    hidden_path = table_dir / f".{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(create_arrow_table(name, rows), hidden_path)
    hidden_path.rename(table_dir / hidden_path.name[1:])


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted in ascending order."""
    return [
        tuple(row.values())
        for row in collect_records(df.select(*columns).orderBy(*columns))
    ]


def collect_ranked_lists(df: DataFrame, key: str) -> dict[int, list[dict]]:
    """Collect rows grouped by ``key`` in rank order, asserting that ranks are consecutive from 1."""
    ranked_lists: dict[int, list[dict]] = {}
    for row in sorted(collect_records(df), key=lambda row: row["rank"]):
        ranked_lists.setdefault(row[key], []).append(row)
        assert row["rank"] == len(ranked_lists[row[key]])
    return ranked_lists


def measure_bytes_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from files while running ``action``.

    Temporarily disables vectored reads, which would not be counted, and shrinks the read
    buffer so that buffering does not inflate the count.
    """
    file_system = spark._jvm.org.apache.hadoop.fs.FileSystem
    hadoop_conf = file_system.getLocal(spark._jsc.hadoopConfiguration()).getConf()

    def get_total_bytes_read() -> int:
        return sum(stats.getBytesRead() for stats in file_system.getAllStatistics())

    bytes_before = get_total_bytes_read()
    original_buffer_size = hadoop_conf.get(_READ_BUFFER)
    spark.conf.set(_VECTORED_READS, "false")
    hadoop_conf.set(_READ_BUFFER, "4096")
    try:
        action()
    finally:
        spark.conf.unset(_VECTORED_READS)
        hadoop_conf.set(_READ_BUFFER, original_buffer_size)
    return get_total_bytes_read() - bytes_before
