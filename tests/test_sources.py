import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from routeledger.sources import files
from routeledger.sources.feeds import fingerprint_feeds, read_feed
from routeledger.sources.scratch import materialize, shared_folder, temporary_steps
from routeledger.sources.tables import DELETED_COLUMN, Table
from tests.support import assert_rows_equal, write_feeds, write_rows

SCHEMA = "id int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", ["id"], SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values, schema=SCHEMA: spark.createDataFrame(list(values), schema)


def test_new_table_is_empty(spark, table):
    assert not table.exists()
    assert_rows_equal(table.read(), [])
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()


def test_merge_inserts_updates_and_deletes(spark, table, rows):
    table.replace(rows((1, "a"), (2, "b"), (3, "c"))).merge(rows((2, "B"), (4, "d")))
    table.merge(
        rows(
            (1, None, True),
            (4, None, False),
            schema=f"{SCHEMA}, {DELETED_COLUMN} boolean",
        )
    ).append(rows((5, "e")))
    expected = [(2, "B"), (3, "c"), (4, None), (5, "e")]
    assert_rows_equal(Table(spark, table.path, ["id"]).read(), expected)
    with pytest.raises(ValueError, match="key"):
        Table(spark, table.path).read()
    assert_rows_equal(Table(spark, table.compact().path).read(), expected)


def test_tagged_write_is_idempotent_until_table_is_replaced(table, rows):
    table.append(rows((1, "a")), "first").append(rows((2, "b"))).compact().append(
        rows((1, "again")), "first"
    )
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    assert_rows_equal(
        table.replace(rows()).append(rows((1, "again")), "first").read(), [(1, "again")]
    )


def test_failed_write_is_not_visible_and_can_be_retried(spark, table, rows):
    table.replace(rows((1, "a")))
    failing_df = spark.range(8, numPartitions=8).select(
        col("id").cast("int"), assert_true(col("id") < 7).cast("string").alias("value")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df, "next")
    assert_rows_equal(table.read(), [(1, "a")])
    assert_rows_equal(table.replace(rows((2, "b")), "next").read(), [(2, "b")])


def test_single_writer_caches_directory_listing(spark, table, rows, monkeypatch):
    writer = Table(
        spark, table.merge(rows((1, "a")), "first").path, ["id"]
    ).as_only_writer()
    with monkeypatch.context() as patch:
        patch.delattr(files, "child_names")
        writer.merge(rows((2, "b")), "second").compact().merge(rows((3, "c")))
        writer.merge(rows((1, "again")), "first").merge(rows((2, "again")), "second")
        assert_rows_equal(writer.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert_rows_equal(table.read(), [(1, "a"), (2, "b"), (3, "c")])


def test_replace_keeps_previous_snapshot_readable(table, rows):
    snapshot_df = table.replace(rows((1, "a"))).read()
    table.replace(rows((2, "b")))
    assert_rows_equal(snapshot_df, [(1, "a")])


def test_feeds_are_read_from_csv_and_json(spark, tmp_path):
    (tmp_path / "route_candidates.csv").write_text(
        'route_id,generation,cand_id,visits\n7,1,0,"[3, 1, 2]"\n7,1,1,\n'
    )
    (tmp_path / "staff_users.json").write_text(
        json.dumps({"user_id": 1, "first_name": "Ana"})
    )
    assert_rows_equal(
        read_feed(spark, tmp_path, "route_candidates"),
        [(7, 1, 0, [3, 1, 2]), (7, 1, 1, None)],
    )
    assert_rows_equal(read_feed(spark, tmp_path, "staff_users"), [(1, "Ana", None)])
    with pytest.raises(FileNotFoundError, match="receipts"):
        read_feed(spark, tmp_path, "receipts")


def test_feed_fingerprint_changes_with_data_and_settings(spark, tmp_path):
    fingerprint = fingerprint_feeds(spark, write_feeds(tmp_path), "staff_users")
    assert fingerprint_feeds(spark, tmp_path, "staff_users") == fingerprint
    assert fingerprint_feeds(spark, tmp_path, "staff_users", settings=1) != fingerprint
    assert (
        fingerprint_feeds(
            spark, write_feeds(tmp_path, staff_users=[(1,)]), "staff_users"
        )
        != fingerprint
    )


def test_feed_fingerprint_changes_when_part_file_changes(spark, tmp_path):
    part_file = tmp_path / "staff_users.parquet" / "part.parquet"
    write_rows(part_file, "staff_users", [(1,)])
    fingerprint = fingerprint_feeds(spark, tmp_path, "staff_users")
    assert fingerprint_feeds(spark, tmp_path, "staff_users") == fingerprint
    write_rows(part_file, "staff_users", [(2,)])
    assert fingerprint_feeds(spark, tmp_path, "staff_users") != fingerprint


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_steps_removes_only_results_created_in_its_scope(spark):
    existing_df = materialize(spark.range(3))
    scratch_dir = Path(shared_folder(spark))
    paths_before = set(scratch_dir.iterdir())
    with temporary_steps(spark):
        assert materialize(existing_df).count() == 3
    assert set(scratch_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
