"""Tests for joins, global ordering, quantiles, connected components and scratch storage.

Config overrides force the code paths used for large inputs.
"""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddspend import runtime
from oddspend.operators.components import connected_components
from oddspend.operators.joins import lookup_join
from oddspend.operators.ordering import with_row_number
from oddspend.operators.quantiles import compute_exact_quantiles
from oddspend.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, QUANTILE_VALUES
from tests.support import assert_same_rows, override_conf

LARGE_INPUT_CONF = {
    MAX_BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(spark, how):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS twice")
    with override_conf(spark, LARGE_INPUT_CONF | {MAX_GROUP_ROWS: 50}):
        joined = (
            lookup_join(df, lookup_df, ["key"], ["id"], how)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert joined.to_pandas().query("key > 0").groupby("key").task.nunique().max() == 1
    assert_same_rows(joined.drop_columns("task"), df.join(lookup_df, "key", how))
    assert joined.to_pandas().query("key == 0").task.value_counts().max() < 600


def test_with_row_number_matches_window_function(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 11) AS team", "id * 7919 % 13 AS points"
    )
    with override_conf(spark, LARGE_INPUT_CONF):
        actual_df = with_row_number(
            df, [F.desc("points"), "id"], "place", within=["team"]
        ).select(*df.columns, "place")
        expected_df = df.selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY team ORDER BY points DESC, id)) AS place",
        )
        assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("fetched", [100, 100_000])
def test_quantiles_are_exact(spark, fetched):
    rng = np.random.default_rng(0)
    size = 5001
    probabilities = [0, 0.01, 0.25, 1 / 3, 0.5, 1]
    columns = {
        "long tail": rng.lognormal(0, 5, size) * rng.choice([-1, 1], size),
        "hot_value": np.where(rng.random(size) < 0.4, 0.0, rng.normal(size=size)),
        "flag": (np.arange(size) > 1666).astype(float),
        "sparse": np.where(np.arange(size) % 1000 == 1, np.arange(size), np.nan),
        "empty": np.full(size, np.nan),
    }
    df = spark.createDataFrame(
        pa.table(
            {
                name: pa.array(values, from_pandas=True)
                for name, values in columns.items()
            }
        )
    )
    with override_conf(spark, {QUANTILE_VALUES: fetched}):
        actual = compute_exact_quantiles(df, list(columns), probabilities)
    assert actual.pop("empty") == [None] * len(probabilities)
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.nanquantile(columns[name], probabilities), rel=1e-9
        )


def test_connected_components_on_graph_too_large_for_one_task(spark):
    chain_edges = [(node, node + 1) for node in range(100, 220)]
    star_edges = [(1000, node) for node in range(-40, 0)]
    with override_conf(spark, {MAX_GROUP_ROWS: 50}):
        components_df = connected_components(
            spark.createDataFrame(
                [*chain_edges, *star_edges, (7, 8), (8, 7), (9, 9)],
                "a bigint, b bigint",
            )
        )
    expected = (
        dict.fromkeys(range(100, 221), 100)
        | dict.fromkeys([1000, *range(-40, 0)], -40)
        | {7: 7, 8: 7}
    )
    assert dict(components_df.collect()) == expected


def test_scratch_files_use_shared_dir_and_scope_deletes_only_its_own(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(runtime.materialize(spark.range(1)))
    with runtime.scratch_scope(spark):
        scoped_file = get_first_input_file(
            *runtime.run_concurrently(
                spark, lambda: runtime.materialize(spark.range(1))
            )
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlparse(runtime.get_shared_dir(spark)).path)


@pytest.mark.parametrize("patience", [20, -1])
def test_metrics_are_collected_with_or_without_event_timeout(
    spark, monkeypatch, patience
):
    monkeypatch.setattr(runtime, "_SECONDS_TO_AWAIT_MEASURES", patience)
    assert runtime.materialize_with_metrics(spark.range(5), "count(*)", "max(id)")[
        1
    ] == [5, 4]
    assert runtime.materialize_with_metrics(spark.range(0), "count(*)", "max(id)")[
        1
    ] == [0, None]


def test_retained_result_is_readable_after_scope_exit(spark):
    with runtime.scratch_scope(spark) as retain:
        retained_df = retain(runtime.materialize(spark.range(3)))
    assert retained_df.count() == 3


def test_shipped_package_remains_available_after_scope_exit(spark, monkeypatch):
    shipped_paths = []
    monkeypatch.setattr(runtime, "_shipped_to", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped_paths.append)
    with runtime.scratch_scope(spark):
        runtime.ship_package(spark)
    assert (
        "oddspend/operators/trees.py"
        in ZipFile(urlparse(*shipped_paths).path).namelist()
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)
