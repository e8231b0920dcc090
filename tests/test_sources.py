"""Tests for tables, file formats and the database connection."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error
from marquee.sources import table as tables
from marquee.sources import versions
from marquee.sources.database import URL_SETTING, open_database
from marquee.sources.inputs import read_files, read_input
from marquee.sources.table import Table
from marquee.sources.versions import VersionedFolder
from tests.compare import assert_same_rows
from tests.rows import timestamp_at, values

COLUMNS = ("id", "part", "text")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), ["id"], "part")


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(
        list(data), "id int, part int, text string"
    )


def test_last_write_wins_and_reads_are_snapshot_isolated(table, rows):
    table.replace(rows((1, 1, "a"), (2, 2, "b")))
    snapshot_df = table.read()
    table.append(rows((3, 1, "c")))
    table.upsert(rows((1, 1, "first"), (3, 1, None)))
    table.upsert(rows((1, 1, "second"), (4, 9, "d")))
    table.upsert(rows())
    assert values(table.read(), *COLUMNS) == [
        (1, 1, "second"),
        (2, 2, "b"),
        (3, 1, None),
        (4, 9, "d"),
    ]
    assert values(snapshot_df, *COLUMNS) == [(1, 1, "a"), (2, 2, "b")]


def test_failed_write_is_not_committed(table, rows):
    table.replace(rows((1, 1, "a")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            rows((1, 1, "b")).withColumn("text", raise_error("stopped").cast("string"))
        )
    assert values(table.read(), "text") == [("a",)]
    table.upsert(rows((1, 1, "c")))
    assert values(table.read(), "text") == [("c",)]


def test_labelled_write_is_idempotent_and_returns_same_rows(table, rows):
    table.insert_new(rows((1, 1, "a")), "first")
    for _ in range(2):
        assert values(
            table.insert_new(rows((1, 1, "a"), (2, 1, "b"), (2, 1, "b")), "second"),
            "id",
        ) == [(2,)]
    assert values(table.read(), "id") == [(1,), (2,)]
    assert values(table.matching(rows((1, 1, ""), (2, 1, "")), "second"), "id") == [
        (1,)
    ]


def test_matching_prunes_partitions(table, rows):
    table.replace(rows((1, 1, "a"), (2, 2, "b")))
    table.upsert(rows((2, 2, "c")))
    matched_df = table.matching(rows((1, 1, "")))
    assert values(matched_df, "id") == [(1,)]
    assert (
        "PartitionFilters: []"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_compaction_preserves_rows_labels_and_superseded_folders(
    spark, table, rows, tmp_path
):
    table.replace(rows((1, 1, "a")))
    for text in ("b", "c"):
        table.upsert(rows((1, 1, text)), text)
        Table(spark, str(tmp_path / "a table")).compact()
    table.upsert(rows((1, 1, "replayed")), "c")
    assert (
        values(table.read(), *COLUMNS) == [(1, 1, "c")]
        and len(table.read().inputFiles()) == 1
    )
    assert [
        Path(folder.removeprefix("file:")).is_dir()
        for folder in table.superseded_folders()
    ] == [True, True]


def test_compaction_preserves_concurrent_write(table, rows, monkeypatch):
    original_restate = VersionedFolder.restate

    def restate_with_concurrent_write(*args):
        table.upsert(rows((1, 1, "meanwhile")))
        return original_restate(*args)

    monkeypatch.setattr(VersionedFolder, "restate", restate_with_concurrent_write)
    table.replace(rows((1, 1, "a")))
    table.append(rows((2, 1, "b")))
    table.compact()
    assert values(table.read(), "id", "text") == [(1, "meanwhile"), (2, "b")]


def test_upsert_can_delete_and_reinsert_keys(table, rows):
    table.replace(rows((1, 1, "a"), (2, 2, "b"), (3, 1, "c")))
    assert values(
        table.upsert(
            rows((4, 1, "d")), delete=rows((1, 1, ""), (2, 2, "")).drop("text")
        ),
        "id",
    ) == [(4,)]
    for text in "uvwxyz":
        table.upsert(rows((2, 2, text)))
    assert values(table.read(), "id", "text") == [(2, "z"), (3, "c"), (4, "d")]


def test_read_after_many_writes_needs_few_files_and_listings(table, rows, monkeypatch):
    monkeypatch.setattr(versions, "_ERA", 4)
    monkeypatch.setattr(tables, "_MERGED_AT_ONCE", 2)
    for batch_id in range(33):
        (table.append if batch_id < 5 else table.upsert)(
            rows((batch_id % 5, 1, str(batch_id))), f"batch{batch_id}"
        )
    original_listed = VersionedFolder._listed
    eras = []
    monkeypatch.setattr(
        VersionedFolder,
        "_listed",
        lambda folder, era: eras.append(era) or original_listed(folder, era),
    )
    result_df = table.read()
    assert values(result_df, "text") == [(str(batch_id),) for batch_id in range(28, 33)]
    assert eras == [8, 0] and len(result_df.inputFiles()) == 2
    assert values(table.matching(rows((1, 1, "")), "batch31"), "text") == [("26",)]


def test_missing_table_error_includes_table_name(table):
    with pytest.raises(FileNotFoundError, match="a table"):
        table.read()


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_catalog_round_trips_through_each_file_format(
    spark, small_dir, tmp_path, file_format
):
    movies = read_input(spark, small_dir, "movies")
    write_options = {
        "header": True,
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    movies.write.format(file_format).options(**write_options).save(
        str(tmp_path / "movies")
    )
    assert_same_rows(
        read_files(spark, str(tmp_path / "movies"), "movies", file_format), movies
    )


def test_database_url_is_read_from_spark_conf(spark):
    session = spark.newSession()
    # This is a dummy URL; the test never connects to it.
    session.conf.set(URL_SETTING, "jdbc:postgresql://db.example/users")
    with open_database(session) as database:
        assert (
            database.url == "jdbc:postgresql://db.example/users"
            and "example" not in repr(database)
        )
