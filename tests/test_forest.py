import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from oddspend.operators.forest import (
    Forest,
    ForestParams,
    _sample_tree_candidates,
    fit_detector,
    fit_forest,
)
from oddspend.operators.matrix import MatrixLayout, FeatureMatrix, assemble
from oddspend.plans import monitoring, scoring_sql
from oddspend.plans.common import load_matrix_and_detector, load_scaled_matrix
from oddspend.sources.model_store import ModelArchive
from tests.support import assert_same_rows, data_dir, write_table, read_arrow, run_sql


def test_small_matrix_uses_all_rows_and_stops_splitting_at_identical_rows(spark):
    points = [(0, 1.0, 5.0), (1, 1.0, 5.0), (2, 1.0, 5.0), (3, 2.0, 5.0), (4, 2.0, 5.0)]
    forest = fit_forest(
        FeatureMatrix.of_scaled_table(
            spark.createDataFrame(points, "row_id bigint, a double, constant double")
        )
    )
    nodes = forest.nodes.to_pandas()
    assert forest.params.max_samples == 5
    assert nodes.groupby("n_samples").size().to_dict() == {2: 100, 3: 100, 5: 100}
    splits = nodes.dropna(subset="threshold")
    assert (
        set(splits.feature_pos) == {0} and splits.threshold.between(1, 2, "left").all()
    )
    assert splits.threshold.mean() == pytest.approx(1.5, abs=0.1)


def test_sampling_is_uniform_when_input_exceeds_candidate_pool(spark):
    df = assemble(spark.range(300_000), ["int(id >= 200000)"])
    nodes = fit_forest(
        FeatureMatrix(df, ("id",), MatrixLayout(("is_late",)))
    ).nodes.to_pandas()
    assert nodes[nodes.node_id.isin(nodes.right_id)].n_samples.mean() == pytest.approx(
        128 / 3, abs=2.5
    )


def test_injected_outliers_are_flagged(spark):
    rng = np.random.default_rng(3)
    points = np.vstack(
        [
            rng.uniform(20, 60, (10, 4)) * rng.choice([-1, 1], (10, 4)),
            rng.normal(size=(990, 4)),
        ]
    )
    df = spark.createDataFrame(
        pa.table({"row_id": np.arange(1000), **dict(zip("abcd", points.T))})
    )
    matrix = FeatureMatrix.of_scaled_table(df)
    assert sorted(
        row.row_id for row in fit_detector(matrix)[0].anomalies(matrix.rows).collect()
    ) == list(range(10))


def test_threshold_is_exact_when_only_score_tail_is_materialized(spark):
    matrix = load_scaled_matrix(spark, data_dir("sf0.1"))
    detector, flagged_df = fit_detector(matrix)
    assert detector.offset == pytest.approx(
        detector.score(matrix.rows)
        .select("raw_score")
        .toPandas()
        .raw_score.quantile(0.01),
        abs=1e-15,
    )
    assert flagged_df.count() == math.ceil(0.01 * (matrix.size - 1))


def test_fit_rejects_too_few_rows(spark, small_dir):
    matrix = load_scaled_matrix(spark, small_dir)
    with pytest.raises(ValueError, match="empty matrix"):
        fit_forest(replace(matrix, rows=matrix.rows.limit(0)))
    with pytest.raises(ValueError, match="at least two rows"):
        fit_detector(replace(matrix, rows=matrix.rows.limit(1)))


def test_forest_validates_trees_nodes_and_features(spark, small_dir):
    forest = load_matrix_and_detector(spark, small_dir)[1].forest
    deepest_node = forest.nodes.sort_by("depth").to_pylist()[-1]
    with pytest.raises(ValueError, match="100 trees but has 99"):
        Forest(
            spark,
            forest.nodes.filter(pc.field("tree_id") != deepest_node["tree_id"]),
            forest.layout,
            forest.params,
        )
    with pytest.raises(ValueError, match="lacks part of a tree"):
        Forest(
            spark,
            forest.nodes.filter(pc.field("node_id") != deepest_node["node_id"]),
            forest.layout,
            forest.params,
        )
    with pytest.raises(ValueError, match="uses a feature"):
        Forest(
            spark, forest.nodes, MatrixLayout(forest.layout.numeric[:-1]), forest.params
        )


def test_corrupt_forest_is_rejected_unless_allow_damaged_is_set(
    spark, small_dir, tmp_path
):
    latest_model_filter = "model_id = (SELECT max(model_id) FROM saved_models)"
    first_tree_filter = (
        f"tree_id = (SELECT min(tree_id) FROM forest_nodes WHERE {latest_model_filter})"
    )
    corrupt_nodes_sql = f"SELECT * REPLACE (if({first_tree_filter} AND depth = 0, NULL, threshold) AS threshold) FROM forest_nodes"
    input_dir = write_table(
        tmp_path, "forest_nodes", run_sql(corrupt_nodes_sql, small_dir)
    )
    for name in ("saved_models", "scaled_rows"):
        write_table(tmp_path, name, read_arrow(small_dir, name))
    models_df, nodes_df = (
        spark.read.parquet(f"{input_dir}/{name}.parquet")
        for name in ("saved_models", "forest_nodes")
    )
    with pytest.raises(ValueError, match="1 damaged nodes"):
        ModelArchive(
            models_df, nodes_df, load_scaled_matrix(spark, input_dir).layout
        ).newest()

    scores_df = monitoring.saved_model_scores(
        spark, input_dir, allow_damaged=True, quarantine_dir=f"{tmp_path}/lost"
    )
    assert_same_rows(scores_df, run_sql(scoring_sql.STORED_MODEL_SCORES, input_dir))
    quarantine_sql = f"SELECT node_id, if(depth = 0, 'damaged', 'cut_off') AS reject_reason FROM forest_nodes WHERE {first_tree_filter}"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lost").select("node_id", "reject_reason"),
        run_sql(quarantine_sql, input_dir),
    )


def test_candidate_pool_scales_with_forest_size(spark):
    matrix = FeatureMatrix(
        assemble(spark.range(300_000), ["id"]), ("id",), MatrixLayout(("a",))
    )
    assert (
        _sample_tree_candidates(matrix, ForestParams(40, 2048))
        .select("_row")
        .distinct()
        .count()
        > 100_000
    )


def test_recalibrated_thresholds_are_within_rank_error_bounds(spark):
    input_dir = data_dir("sf0.01")
    raw_scores = np.sort(
        run_sql(scoring_sql.STORED_MODEL_SCORES, input_dir)["raw_score"]
    )
    thresholds = monitoring.score_threshold_approx(spark, input_dir).collect()
    assert [(row.contamination, row.row_count) for row in thresholds] == [
        (0.01, len(raw_scores)),
        (0.02, len(raw_scores)),
    ]
    for row in thresholds:
        min_rank, max_rank = (
            (row.contamination + error) * (len(raw_scores) - 1)
            for error in (-0.0005, 0.0005)
        )
        assert (
            raw_scores[math.floor(min_rank)] - 1e-12
            <= row.new_offset
            <= raw_scores[math.ceil(max_rank)] + 1e-12
        )
        assert row.num_flagged == (raw_scores < row.new_offset - 1e-12).sum()
