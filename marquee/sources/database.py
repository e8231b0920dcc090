"""Read from and write to a relational database over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from marquee.runtime import checkpoint, is_local

URL_SETTING = "spark.marquee.database.url"

_MAX_LOAD_ATTEMPTS = 3
_DERBY_DROPPED_SQLSTATE = "08006"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A database at a JDBC URL. ``connections`` limits the number of tasks that connect concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str, key: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on its integer ``key`` column."""
        bounds_query = (
            f'(SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {table}) bounds'
        )
        min_key, max_key = self.spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.properties)
        ).first()
        return self._read_range(table, key, min_key or 0, max_key or 0)

    def insert_new(self, df: DataFrame, table: str, key: str) -> None:
        """Insert one row for each ``key`` not already in the table, creating the table if needed.

        ``key`` is the table's primary key. If an executor is lost just after committing, the database rejects
        the retried task's duplicate keys, and the load is retried with the rows that are still missing.
        """
        df = checkpoint(df.dropDuplicates([key]))
        self._create(df, table, key)
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        if min_key is None:
            return
        for attempt in range(1, _MAX_LOAD_ATTEMPTS + 1):
            existing_keys = (
                self._read_range(table, key, min_key, max_key)
                .select(key)
                .where(col(key).between(min_key, max_key))
            )
            new_rows = checkpoint(df.join(existing_keys, key, "left_anti"))
            try:
                # Disjoint key ranges avoid index page contention between writers.
                self._append(
                    new_rows.repartitionByRange(
                        self.connections, key
                    ).sortWithinPartitions(key),
                    table,
                )
                return
            except Py4JJavaError:
                if attempt == _MAX_LOAD_ATTEMPTS:
                    raise
                _LOG.warning(
                    "loading %s failed; trying again with the rows still missing",
                    table,
                    exc_info=True,
                )

    def _read_range(
        self, table: str, key: str, min_key: int, max_key: int
    ) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url,
            table,
            key,
            min_key,
            max_key,
            self.connections,
            properties=properties,
        )

    def _append(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(
            self.url, table, "append", {"batchsize": "10000", **self.properties}
        )

    def _create(self, df: DataFrame, table: str, key: str) -> None:
        """Create the table if absent using Spark's JDBC type mapping, then add the primary key, which Spark cannot."""
        schema_df = df.withColumn(key, coalesce(key, lit(0))).limit(0)
        schema_df.write.jdbc(self.url, table, "ignore", dict(self.properties))
        with _connect(self.spark, self.url, self.properties) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            schema, _, name = stored_name.rpartition(".")
            if not metadata.getPrimaryKeys(None, schema or None, name).next():
                connection.createStatement().executeUpdate(
                    f'ALTER TABLE {table} ADD PRIMARY KEY ("{key}")'
                )


@contextmanager
def _connect(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[JavaObject]:
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    try:
        yield connection
    finally:
        connection.close()


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``spark.marquee.database.url``.

    Without that setting, a local session uses an embedded in-memory database, which is visible only to
    its own process and is dropped when the ``with`` block exits.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    # Prevent embedded Derby from leaving a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    embedded_url = f"jdbc:derby:memory:marquee{uuid.uuid4().hex}"
    with _connect(spark, embedded_url, {"create": "true"}):
        pass
    try:
        yield Database(spark, embedded_url)
    finally:
        try:
            with _connect(spark, embedded_url, {"drop": "true"}):
                pass
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception with this SQLSTATE.
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
