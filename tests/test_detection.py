"""Tests for the end-to-end detection jobs. All input files are synthetic."""

import json
import math
import shutil
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from oddspend.__main__ import main
from oddspend.operators.detection import fit_model
from oddspend.operators.forest import ForestParams
from oddspend.operators.recipes import EXPLORATORY_CONFIG, build_features
from oddspend.operators.shapley import get_cached_tree_shapley
from oddspend.plans import detection, explanations_sql, maintenance_sql, matrices_sql
from oddspend.plans.common import read_feed, read_history
from oddspend.sources.model_store import IncompleteModelError, load_model
from tests import brute_force
from tests.support import (
    assert_same_rows,
    write_table,
    read_arrow,
    read_csv_rows,
    run_sql,
)


def expected_anomaly_count(row_count: int) -> int:
    return math.ceil((row_count - 1) / 100)


def check_rows_are_unchanged(actual, input_dir: str) -> None:
    source = read_arrow(input_dir, "txn_history")
    assert_same_rows(
        actual.select(source.column_names),
        source.join(actual.select(["txn_id"]), "txn_id", join_type="left semi"),
    )


def check_scores(scored_rows: list[dict], matrix: pd.DataFrame, model) -> None:
    """Assert that the scores match a brute-force evaluation of the saved trees on the reference SQL matrix."""
    nodes = model.detector.forest.nodes.to_pylist()
    layout = model.state.layout
    for row in scored_rows:
        features = matrix.loc[row["txn_id"]]
        categories = (
            features[f"{name}_indicator"]
            and features[f"{name}_indicator"][len(name) + 1 :]
            for name in layout.categorical
        )
        path_length = brute_force.mean_path_length(
            nodes,
            [*features[list(layout.numeric)].astype(float).fillna(0), *categories],
        )
        raw_score = -(2 ** (-path_length / brute_force.average_path_length(128)))
        assert row["anomaly_score"] == pytest.approx(raw_score - model.detector.offset)


def check_explanations(
    actual: pa.Table, matrix: pd.DataFrame, forest, sentences_sql: str, tmp_dir
) -> None:
    """Assert that each explanation matches the one the reference SQL builds from that row's top attributions."""
    one_hot_matrix = pd.get_dummies(matrix, prefix="", prefix_sep="").fillna(0)
    feature_values = one_hot_matrix.loc[
        actual["txn_id"].to_numpy(), forest.feature_names
    ].to_numpy(float)
    requests = {
        "request_id": actual["txn_id"],
        "top_n": [3] * len(actual),
        "feature_names": [forest.feature_names] * len(actual),
        "feature_values": feature_values.tolist(),
        "attributions": get_cached_tree_shapley(forest.trees)
        .values(feature_values)
        .tolist(),
    }
    expected = run_sql(
        sentences_sql, write_table(tmp_dir, "explain_requests", pa.table(requests))
    )
    assert_same_rows(
        actual.select(["txn_id", "explanation"]),
        expected.rename_columns(["txn_id", "explanation"]),
    )


def reference_scores(matrix: pd.DataFrame) -> pd.Series:
    return pd.Series(
        brute_force.isolation_scores(pd.get_dummies(matrix).fillna(0).to_numpy(float)),
        matrix.index,
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("detection")


@pytest.fixture(scope="module")
def report(spark, odd_dir, output):
    return detection.detect_and_explain_table(spark, odd_dir, output).toArrow()


def test_report_explains_each_flagged_row_by_its_own_features(
    spark, odd_dir, output, report
):
    matrix = run_sql(matrices_sql.MODEL_MATRIX, odd_dir).to_pandas().set_index("txn_id")
    model = load_model(spark, f"{output}/model")
    assert len(report) == expected_anomaly_count(len(matrix))
    check_rows_are_unchanged(report, odd_dir)
    check_scores(report.to_pylist(), matrix, model)
    for row in report.to_pylist():
        numeric_values = (
            matrix.loc[row["txn_id"], list(model.state.layout.numeric)]
            .astype(float)
            .fillna(0)
        )
        valid_phrases = [
            f"{name} = {value:.2f} " for name, value in numeric_values.items()
        ]
        valid_phrases += [
            f" {row[name]}, which" for name in ("txn_type", "location", "device")
        ]
        reasons = row["explanation"].lower().split("score; ")
        assert (
            len(reasons) == 3
            and row["anomaly_score"] < 0
            and row["anomaly_label"] == -1
        )
        assert all(
            any(text.lower().replace("_", " ") in reason for text in valid_phrases)
            for reason in reasons
        )


def test_explanations_use_top_attributions(spark, odd_dir, output, report, tmp_path):
    matrix = run_sql(matrices_sql.MODEL_MATRIX, odd_dir).to_pandas().set_index("txn_id")
    forest = load_model(spark, f"{output}/model").detector.forest
    check_explanations(report, matrix, forest, explanations_sql.SENTENCES, tmp_path)


def test_flagged_rows_score_low_under_reference_forest(odd_dir, report):
    scores = reference_scores(
        run_sql(matrices_sql.MODEL_MATRIX, odd_dir).to_pandas().set_index("txn_id")
    )
    assert np.mean(scores[report["txn_id"].to_numpy()] <= scores.quantile(0.1)) >= 2 / 3


def test_retraining_matches_fresh_fit_on_merged_table(
    spark, odd_dir, output, report, tmp_path
):
    params = ForestParams(50, 64, 0.02)
    alerts_df = detection.retrain_after_feed(
        spark, odd_dir, tmp_path / "out", f"{output}/model", params
    )
    merged = run_sql(
        f"SELECT * EXCLUDE (merge_action, delivery_id) FROM ({maintenance_sql.MERGED_HISTORY})",
        odd_dir,
    )
    refitted_df = detection.score_transactions(
        spark, write_table(tmp_path, "txn_history", merged), params=params
    )
    assert_same_rows(
        alerts_df.where("alert_change != 'withdrawn'").select(
            *merged.column_names, "new_score"
        ),
        refitted_df.where("anomaly_label = -1").selectExpr(
            *merged.column_names, "anomaly_score AS new_score"
        ),
    )
    alert_rows, feed_matrix = (
        alerts_df.toArrow().to_pylist(),
        run_sql(matrices_sql.FEED_MATRIX, odd_dir).to_pandas(),
    )
    feed_matrix = feed_matrix.set_index("txn_id")
    assert {
        (row["old_score"] < 0, row["new_score"] < 0, row["alert_change"])
        for row in alert_rows
    } == {(True, True, "kept"), (False, True, "raised"), (True, False, "withdrawn")}
    feed_rows = [
        row | {"anomaly_score": row["old_score"]}
        for row in alert_rows
        if row["txn_id"] in feed_matrix.index
    ]
    check_scores(feed_rows, feed_matrix, load_model(spark, f"{output}/model"))
    assert feed_rows and all(
        row["unseen_values"] == feed_matrix.unseen_values[row["txn_id"]]
        for row in feed_rows
    )
    assert load_model(spark, f"{tmp_path}/out/model").detector.forest.params == params


def test_retraining_with_empty_feed_keeps_all_alerts(
    spark, odd_dir, output, report, tmp_path
):
    alerts_df = detection.retrain(
        read_history(spark, odd_dir),
        read_feed(spark, odd_dir).limit(0),
        tmp_path,
        f"{output}/model",
    )
    unchanged_df = alerts_df.where("alert_change = 'kept' AND old_score = new_score")
    assert_same_rows(unchanged_df.select("txn_id"), report.select(["txn_id"]))
    assert alerts_df.count() == len(report)


def test_report_is_sorted_by_user_and_timestamp(spark, output, report):
    sorted_report = report.sort_by(
        [(column, "ascending") for column in ("user_id", "timestamp", "txn_id")]
    )
    csv_rows = [
        (int(row["txn_id"]), row["explanation"])
        for row in read_csv_rows(output / "report")
    ]
    assert csv_rows == [
        (row["txn_id"], row["explanation"]) for row in sorted_report.to_pylist()
    ]
    assert (
        spark.read.parquet(f"{output}/quarantine")
        .where("txn_id = 10")
        .first()
        .reject_reason
        == "no_user_no_timestamp"
    )


def test_scoring_is_independent_of_input_order(spark, odd_dir, report, tmp_path):
    input_dir = write_table(
        tmp_path,
        "txn_history",
        run_sql("FROM txn_history ORDER BY hash(txn_id)", odd_dir),
    )
    scored_df = detection.score_transactions(spark, input_dir)
    assert scored_df.where("raw_score BETWEEN -1 AND 0").count() == len(
        run_sql(matrices_sql.MODEL_MATRIX, odd_dir)
    )
    assert_same_rows(
        scored_df.where("anomaly_label = -1").drop("raw_score"),
        report.drop_columns("explanation"),
    )


def test_reloaded_model_scores_and_explains_feed(spark, odd_dir, output, report):
    matrix = run_sql(matrices_sql.FEED_MATRIX, odd_dir).to_pandas().set_index("txn_id")
    scored = (
        detection.score_feed_after_reload(spark, odd_dir).toArrow().sort_by("txn_id")
    )
    assert scored["txn_id"].to_pylist() == sorted(matrix.index)
    check_scores(scored.to_pylist()[:60], matrix, load_model(spark, f"{output}/model"))

    explained = (
        detection.explain_feed(spark, odd_dir, f"{output}/model", top_n=2)
        .toPandas()
        .sort_values("txn_id")
    )
    assert (
        explained.txn_id.tolist()
        == scored.to_pandas().query("anomaly_label == -1").txn_id.tolist()
        != []
    )
    assert (explained.explanation.str.count("score; ") == 1).all()


@pytest.mark.parametrize(
    "part", ["manifest.json", "forest/nodes/_SUCCESS", "features/manifest.json"]
)
def test_load_model_rejects_incomplete_model(spark, output, report, tmp_path, part):
    (shutil.copytree(output / "model", tmp_path / "model") / part).unlink()
    with pytest.raises(IncompleteModelError):
        load_model(spark, f"{tmp_path}/model")


def test_fit_failure_aborts_job_without_writing_report(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="at least two transactions"):
        detection.detect_and_explain(
            read_history(spark, odd_dir).where("txn_id IN (1, 10)"), tmp_path
        )
    assert not (tmp_path / "report").exists()


def test_identical_transactions_produce_header_only_report(spark, odd_dir, tmp_path):
    template_df = (
        read_history(spark, odd_dir).where("txn_id = 1").drop("txn_id", "user_id")
    )
    identical_df = template_df.selectExpr(
        "explode(sequence(1L, 50L)) AS txn_id", "*"
    ).selectExpr("*", "string(txn_id) AS user_id")
    report_df = detection.detect_and_explain(identical_df, tmp_path)
    assert report_df.collect() == []
    assert [
        part.read_text().split() for part in (tmp_path / "report").glob("*.csv")
    ] == [[",".join(report_df.columns)]]


def test_cli_processes_raw_logs(spark, small_dir, tmp_path, capsys):
    lines = (
        read_arrow(small_dir, "log_lines").to_pandas().sort_values("line_no").fillna("")
    )
    (tmp_path / "in").mkdir()
    for file_name, raw_logs in lines.groupby("file_name").raw_log:
        (tmp_path / "in" / file_name).write_bytes("\n".join(raw_logs).encode())
    main([f"{tmp_path}/in", f"{tmp_path}/out", "--top-n", "2"])
    csv_rows = read_csv_rows(tmp_path / "out/report")
    raw_logs = lines.set_index(["file_name", "line_no"]).raw_log
    assert (
        csv_rows and f"{len(csv_rows)} unusual transactions" in capsys.readouterr().out
    )
    for row in csv_rows:
        assert row["user_id"] in raw_logs[row["file_name"], int(row["line_no"])]
        assert row["explanation"].count("score; ") == 1


def test_extra_export_columns_become_features(spark, tmp_path):
    lines = [
        f"2025-03-01 12:00:00,user{i},debit,5,Leeds,A,{'web' if i % 2 else 'card'},{i % 7}"
        for i in range(90)
    ]
    lines.insert(40, "2025-03-01 12:00:00,odd,debit,5,Leeds,A,pigeon,30")
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [
                "timestamp,user_id,txn_type,txn_amount,location,device,channel,fee",
                *lines,
            ]
        )
    )
    (row,) = detection.detect_and_explain_files(
        spark, tmp_path / "a.csv", tmp_path / "out"
    ).collect()
    assert (row.line_no, row.channel, row.fee) == (42, "pigeon", 30)
    assert (
        "Fee = 30.00 decreased" in row.explanation
        and "Channel pigeon = 1.00 decreased" in row.explanation
    )
    decisions = json.loads((tmp_path / "out/model/features/manifest.json").read_text())[
        "decisions"
    ]
    assert [decision["feature"] for decision in decisions[:2]] == ["txn_amount", "fee"]


def test_consensus_is_intersection_of_dbscan_noise_and_top_anomalies(
    spark, odd_dir, tmp_path
):
    matrix = (
        run_sql(matrices_sql.EXPLORATORY_MATRIX, odd_dir)
        .to_pandas()
        .set_index("txn_id")
    )
    anomalies = (
        detection.top_anomalies_csv(spark, odd_dir, tmp_path)
        .toArrow()
        .sort_by("anomaly_score")
    )
    assert anomalies["score_rank"].to_pylist() == list(
        range(1, expected_anomaly_count(len(matrix)) + 1)
    )
    check_rows_are_unchanged(anomalies, odd_dir)
    csv_rows = read_csv_rows(tmp_path / "top_anomalies")
    assert [int(row["txn_id"]) for row in csv_rows] == anomalies[
        "txn_id"
    ].to_pylist() and "txn_count_24hr" in csv_rows[0]

    noise_ids = matrix.index[
        brute_force.dbscan(pd.get_dummies(matrix).fillna(0).to_numpy(float), 3.0)[1] < 0
    ]
    consensus = detection.consensus_investigation(spark, odd_dir, tmp_path).toArrow()
    assert (
        set(consensus["txn_id"].to_pylist())
        == set(noise_ids) & set(anomalies["txn_id"].to_pylist())
        != set()
    )
    check_rows_are_unchanged(consensus, odd_dir)
    model, _ = fit_model(
        build_features(read_history(spark, odd_dir), recipe=EXPLORATORY_CONFIG)
    )
    check_explanations(
        consensus,
        matrix,
        model.detector.forest,
        explanations_sql.EXPLORATORY_SENTENCES,
        tmp_path,
    )
    assert spark.read.parquet(f"{tmp_path}/counts").collect() == [
        (len(anomalies), len(noise_ids), len(consensus))
    ]
    assert spark.read.parquet(f"{tmp_path}/numeric_summary").count() == 14
    assert spark.read.parquet(
        f"{tmp_path}/category_counts"
    ).toPandas().txn_count.sum() == 5 * len(consensus)


def test_monthly_retraining_skips_months_with_saved_models(spark, small_dir, tmp_path):
    def write_filtered_history(name: str, condition: str) -> str:
        return write_table(
            tmp_path / name,
            "txn_history",
            run_sql(f"FROM txn_history WHERE {condition}", small_dir),
        )

    march_dir = write_filtered_history("march", "month(timestamp) = 3")
    output_dir = tmp_path / "out"
    (march_entry,) = detection.retrain_monthly(spark, march_dir, output_dir).collect()
    row_count = len(run_sql(matrices_sql.MODEL_MATRIX, march_dir))
    decisions = run_sql(matrices_sql.SELECTION, march_dir)["decision"].to_pylist()
    assert march_entry[:4] == (
        date(2025, 3, 1),
        row_count,
        decisions.count("kept"),
        expected_anomaly_count(row_count),
    )
    scores = reference_scores(
        run_sql(matrices_sql.MODEL_MATRIX, march_dir).to_pandas().set_index("txn_id")
    )
    assert march_entry.score_offset == pytest.approx(scores.quantile(0.01), abs=0.04)
    manifest_mtime = (output_dir / "models/2025-03/manifest.json").stat().st_mtime_ns

    latest_txn_filter = "txn_id = (SELECT max_by(txn_id, timestamp) FROM txn_history)"
    registry = sorted(
        detection.retrain_monthly(
            spark,
            write_filtered_history(
                "later", f"month(timestamp) < 5 OR {latest_txn_filter}"
            ),
            output_dir,
        ).collect()
    )
    assert [row.month_start.month for row in registry] == [3, 4] and registry[
        0
    ] == march_entry
    assert (
        output_dir / "models/2025-03/manifest.json"
    ).stat().st_mtime_ns == manifest_mtime
    assert (
        load_model(spark, f"{output_dir}/models/2025-04").detector.offset
        == registry[1].score_offset
    )
