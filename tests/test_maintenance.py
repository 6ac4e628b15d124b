import pytest
from pyspark.errors import PySparkException

from oddspend.operators import changes
from oddspend.operators.features import with_sequence_features
from oddspend.operators.profiles import (
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from oddspend.operators.timeline import SEQUENCE_FEATURES, TIMELINE_COLUMNS
from oddspend.operators.validation import filter_valid
from oddspend.plans import behavior_sql, maintenance, maintenance_sql
from oddspend.plans.common import read_history
from oddspend.runtime import materialize
from oddspend.schema import TRANSACTION_COLUMN_TYPES
from oddspend.session import MAX_BROADCAST_BYTES
from oddspend.sources.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    data_dir,
    get_job_test_id,
    measure_max_shuffle_rows,
    write_table,
    read_arrow,
    run_sql,
    override_conf,
)


def test_keyed_table_upserts_deletes_compacts_and_recovers_from_failed_write(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        tmp_path / "t[1]",
        ["key"],
        "key int, value int",
        parts=1,
        compact_after=2,
    )

    def upsert(label: str, values: str) -> dict:
        table.upsert(
            spark.sql(f"FROM VALUES {values} AS rows(key, value, _deleted)"), label
        )
        return dict(table.read().collect())

    assert table.read().collect() == []
    assert upsert("a", "(1, 1, false), (2, 2, false), (NULL, 3, false)") == {
        1: 1,
        2: 2,
        None: 3,
    }
    assert upsert("b", "(1, 0, true), (NULL, 4, false), (9, 0, true)") == {
        2: 2,
        None: 4,
    }
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(8).selectExpr(
                "int(id) AS key", "if(id = 7, raise_error('stop'), 0) AS value"
            ),
            "c",
        )
    assert dict(table.read().collect()) == {2: 2, None: 4} and not table.has("c")
    assert upsert("c", "(1, 5, false)") == {1: 5, 2: 2, None: 4}
    assert all(
        "-snapshot-c/" in file for file in table.read().inputFiles()
    ) and table.has("b")
    assert upsert("d", "(2, 0, true)") == {1: 5, None: 4}
    with pytest.raises(ValueError, match="has the columns"):
        upsert("e", "(2, 'text', false)")


def test_only_affected_partitions_are_read_and_compacted(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path, ["user", "id"], group=["user"], parts=8, compact_after=2
    )
    table.upsert(
        spark.range(400).selectExpr("id % 40 AS user", "id", "0 AS version"), "all"
    )
    for version in (1, 2):
        update_df = spark.sql(f"SELECT 7L AS user, 47L AS id, {version} AS version")
        table.upsert(update_df, f"v{version}")
    user_df = table.read(update_df)
    assert sorted(user_df.collect()) == [
        (7, row_id, 2 * (row_id == 47)) for row_id in range(7, 400, 40)
    ]
    assert len(user_df.inputFiles()) == 1 and len(table.read().inputFiles()) == 8
    assert (
        len(list(tmp_path.glob("*-snapshot-v2/*/*.parquet"))) == 1
        and table.read().count() == 400
    )
    assert table.read(update_df.limit(0)).collect() == []


def test_read_for_large_batch_does_not_shuffle_unchanged_rows(spark, tmp_path):
    def create_df(num_rows: int, version: int):
        return spark.range(num_rows).selectExpr(
            "md5(string(id % 50)) AS user", "id", f"{version} AS version"
        )

    table = KeyedTable(spark, tmp_path, ["user", "id"], group=["user"], parts=2)
    table.upsert(create_df(100_000, 0), "all")
    table.upsert(create_df(1000, 1), "some")
    batch_df = materialize(create_df(100_000, 2))
    with override_conf(
        spark, {MAX_BROADCAST_BYTES: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        current_df = table.read(batch_df)
        assert measure_max_shuffle_rows(current_df) < 2000
        assert dict(current_df.groupBy("version").count().collect()) == {
            0: 99_000,
            1: 1000,
        }


def test_unaffected_users_are_not_shuffled_with_broadcast_disabled(spark):
    history_df = read_history(spark, data_dir("sf0.01"))
    low_volume_user = (
        history_df.groupBy("user_id")
        .count()
        .filter("count BETWEEN 20 AND 60")
        .orderBy("user_id")
        .first()
    )
    versions_df = materialize(
        filter_valid(history_df)
        .filter(history_df.user_id == low_volume_user.user_id)
        .limit(3)
    )
    with override_conf(
        spark, {MAX_BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        users_df = changes.get_affected_users(history_df, versions_df)
        assert measure_max_shuffle_rows(users_df) <= 2 * versions_df.count()
        assert (
            0
            < measure_max_shuffle_rows(
                changes.get_corrected_rows(
                    history_df, versions_df, materialize(users_df)
                )
            )
            <= low_volume_user["count"]
        )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (maintenance.merge_feed_into_history, maintenance_sql.MERGED_HISTORY),
        (maintenance.refresh_user_profiles, maintenance_sql.REFRESHED_PROFILES),
    ],
    ids=get_job_test_id,
)
def test_incremental_update_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, tmp_path, job, sql
):
    for _ in range(2):
        assert_same_rows(job(spark, odd_dir, tmp_path), run_sql(sql, odd_dir))


def test_stale_feed_does_not_overwrite_newer_versions(spark, odd_dir, tmp_path):
    maintenance.merge_feed_into_history(spark, odd_dir, tmp_path / "out")
    stale_dir = write_table(
        tmp_path / "older",
        "txn_feed",
        run_sql("FROM txn_feed WHERE delivery_id = 2", odd_dir),
    )
    write_table(tmp_path / "older", "txn_history", read_arrow(odd_dir, "txn_history"))
    merged_df = maintenance.merge_feed_into_history(spark, stale_dir, tmp_path / "out")
    assert_same_rows(merged_df, run_sql(maintenance_sql.MERGED_HISTORY, odd_dir))


def test_backfill_updates_only_changed_rows(spark, odd_dir, tmp_path):
    repairs_df = maintenance.backfill_sequence_features(spark, odd_dir, tmp_path)
    assert_same_rows(repairs_df, run_sql(maintenance_sql.SEQUENCE_REPAIRS, odd_dir))
    assert (
        maintenance.backfill_sequence_features(spark, odd_dir, tmp_path).collect() == []
    )
    rebuild_sql = behavior_sql.features_query(f"({maintenance_sql.MERGED_HISTORY})")
    expected = run_sql(
        f"SELECT {', '.join(TIMELINE_COLUMNS + SEQUENCE_FEATURES)} FROM ({rebuild_sql})",
        odd_dir,
    )
    assert_same_rows(
        KeyedTable(spark, tmp_path / "sequence_features", ["txn_id"]).read(), expected
    )


def test_large_batch_finds_affected_ranges_without_shuffling_timelines(
    spark, monkeypatch
):
    timestamp_expr = (
        "timestamp_ntz '2025-03-01' + make_dt_interval(0, 0, int(id)) AS timestamp"
    )
    txn_df = spark.range(40_000).selectExpr(
        "id AS txn_id",
        "string(id % 21) AS user_id",
        timestamp_expr,
        "'here' AS location",
        "'phone' AS device",
    )
    stored_df = materialize(with_sequence_features(txn_df.filter("txn_id % 2 = 0")))
    added_df = txn_df.filter("txn_id % 2 = 1")
    shuffle_row_counts = []

    def measure_and_materialize(df):
        shuffle_row_counts.append(measure_max_shuffle_rows(df))
        return materialize(df)

    monkeypatch.setattr(changes, "materialize", measure_and_materialize)
    with override_conf(
        spark, {MAX_BROADCAST_BYTES: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            changes.update_sequence_features(stored_df, materialize(added_df))
            .filter("is_added")
            .count()
            == 20_000
        )
    assert max(shuffle_row_counts) < 1000


def test_small_upsert_does_not_shuffle_history(spark):
    null_columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in TRANSACTION_COLUMN_TYPES.items()
    ]
    history_df, versions_df = (
        materialize(ids_df.selectExpr("nullif(id, 0) AS txn_id", *null_columns))
        for ids_df in (spark.range(50_000), spark.range(0, 60_000, 1000))
    )
    with override_conf(
        spark, {MAX_BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        merged_df = changes.upsert_versions(history_df, versions_df)
        assert measure_max_shuffle_rows(merged_df) < 200
        assert dict(merged_df.groupBy("from_feed").count().collect()) == {
            False: 50_000 - 49,
            True: 60,
        }


def test_amounts_are_aggregated_per_user_not_per_category(spark):
    txn_df = spark.sql(
        "FROM VALUES ('a', 'here', 1D), ('a', 'here', 3D) AS rows(user_id, location, txn_amount)"
    )
    partial_df = materialize(compute_partial_aggregates(txn_df, ["location"]))
    merged_df = merge_partial_aggregates(partial_df, partial_df).select(
        "facet", "txn_count", "avg_user_transaction_amount"
    )
    assert sorted(merged_df.collect()) == [("all", 4, 2.0), ("location", 4, None)]
