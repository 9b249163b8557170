import json
from types import SimpleNamespace

import pytest

from answergauge.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    MissingColumnError,
    MissingTableError,
)
from answergauge.frames import create_small_dataframe
from answergauge.scratch import materialize, shared_folder
from answergauge.sources.receipts import read_receipt, write_receipt
from answergauge.sources.store import Store, publish_table
from answergauge.sources.tables import read_table
from tests.support import assert_same_rows


def test_publish_is_atomic_across_tables(spark, tmp_path):
    publish_table(spark.range(1), "first", str(tmp_path))
    writer = Store(spark, str(tmp_path))
    writer.write("first", spark.range(2))
    writer.write("second", spark.range(3))

    reader = Store(spark, str(tmp_path))
    pre_publish_df = reader.read("first")
    with pytest.raises(MissingTableError):
        reader.read("second")
    writer.publish()
    reader.reload()
    assert [
        df.count()
        for df in (pre_publish_df, reader.read("first"), reader.read("second"))
    ] == [1, 2, 3]


def test_superseded_folders_exclude_retained_releases_and_pending_writes(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    store.write("written_once", spark.range(1))
    versions = []
    for _ in range(3):
        store.write("replaced", spark.range(1))
        store.publish()
        versions += store.folders("replaced")
    store.write("replaced", spark.range(1))
    assert Store(spark, str(tmp_path)).superseded_folders(keep=2) == [
        f"file:{versions[0]}"
    ]


def test_second_concurrent_writer_fails(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()


def test_receipt_round_trips_with_nulls_and_edge_case_keys(spark, configure, tmp_path):
    rows = [
        ("counts", "long " * 12_000, 1.0, None),
        ("counts", 'two\r\nlines": [', None, 'ends like "}'),
        ("counts", "qualità 🙂", 3.0, None),
        ("counts", "", 0.1 + 0.2, None),
        ("counts", None, None, None),
        ("counts", "\\N", 1e300, None),
        ("labels", 'a"b.c', None, "12"),
        ("labels", "flag", None, "true"),
    ]
    schema = "section string, metric string, number_value double, text_value string"
    path = tmp_path / "receipt.json"
    write_receipt(create_small_dataframe(spark, rows[::-1], schema), str(path))
    first_text = path.read_text(encoding="utf-8")
    write_receipt(create_small_dataframe(spark, rows, schema), str(path))

    assert path.read_text(encoding="utf-8") == first_text and "qualità 🙂" in first_text
    labels = json.loads(first_text)["labels"]
    assert {entry["metric"]: entry["value"] for entry in labels} == {
        'a"b.c': "12",
        "flag": True,
    }
    configure({"spark.sql.files.maxPartitionBytes": 10_000})
    stored_df = read_receipt(spark, str(path), ["section", "metric"])
    assert set(map(tuple, stored_df.collect())) == set(rows)
    assert stored_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_read_table_resolves_columns_by_name_and_fails_on_missing_column(
    spark, tmp_path
):
    users_df = spark.sql(
        "select 1 extra, true is_deleted, 7 user_id, 'w' workspace_id, 'x' role"
    )
    users_df.write.parquet(f"{tmp_path}/short/raw_users.parquet")
    users_df.selectExpr("*", "date(null) as created_at").write.parquet(
        f"{tmp_path}/full/raw_users.parquet"
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/full", "raw_users"),
        [("7", "w", "x", None, True)],
    )
    with pytest.raises(MissingColumnError, match="created_at"):
        read_table(spark, f"{tmp_path}/short", "raw_users")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (url,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in url


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
