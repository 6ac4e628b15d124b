"""Save and load fitted models.

Each artifact is a directory of Parquet tables plus a JSON manifest. The manifest is marked incomplete
before any data is written and marked complete last, so a partially written artifact is rejected on load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oddspend.operators.detection import TransactionModel
from oddspend.operators.forest import Detector, Forest, ForestParams
from oddspend.operators.matrix import MatrixLayout
from oddspend.operators.preparation import SelectionDecision, FeatureState
from oddspend.operators.scaling import Scaler
from oddspend.operators.trees import NODE_SCHEMA, find_invalid_nodes
from oddspend.runtime import run_concurrently, resolve_output_dir
from oddspend.sources import files
from oddspend.sources.sinks import archive_existing_output, write_table

_VOCABULARY_SCHEMA = (
    "column_pos int, source_column string, value string, correlated_with string"
)
log = logging.getLogger(__name__)


class IncompleteModelError(RuntimeError):
    """Raised when a model is missing or only partially written."""


def _save_with_manifest(
    spark: SparkSession, path: str, manifest: dict, *write_actions: Callable[[], object]
) -> None:
    archive_existing_output(spark, f"{path}/manifest.json")
    files.write_json(spark, f"{path}/manifest.json", {"complete": False})
    run_concurrently(spark, *write_actions)
    files.write_json(spark, f"{path}/manifest.json", manifest | {"complete": True})


def _load_manifest(spark: SparkSession, path: str, *tables: str) -> dict:
    for required_file in ("manifest.json", *(f"{table}/_SUCCESS" for table in tables)):
        if not files.exists(spark, f"{path}/{required_file}"):
            raise IncompleteModelError(f"The model at {path} lacks {required_file}")
    try:
        manifest = files.read_json(spark, f"{path}/manifest.json")
    except ValueError as error:
        raise IncompleteModelError(
            f"The manifest of the model at {path} is cut off"
        ) from error
    if not manifest.get("complete"):
        raise IncompleteModelError(f"The model at {path} was only partly written")
    return manifest


def save_forest(forest: Forest, path: str, score_offset: float | None = None) -> None:
    """Save the forest's nodes, parameters, ordered feature names and, if known, the score threshold."""
    manifest = {
        "params": asdict(forest.params),
        "layout": asdict(forest.layout),
        "score_offset": score_offset,
    }
    nodes_df = forest.spark.createDataFrame(forest.nodes).coalesce(1)
    _save_with_manifest(
        forest.spark, path, manifest, lambda: write_table(nodes_df, f"{path}/nodes")
    )


def save_detector(detector: Detector, path: str) -> None:
    save_forest(detector.forest, path, detector.offset)


def load_detector(spark: SparkSession, path: str) -> Detector:
    manifest = _load_manifest(spark, path, "nodes")
    if manifest["score_offset"] is None:
        raise IncompleteModelError(
            f"The forest at {path} was saved without a threshold"
        )
    layout = MatrixLayout(
        **{field: tuple(names) for field, names in manifest["layout"].items()}
    )
    nodes_df = spark.read.schema(NODE_SCHEMA).parquet(
        files.escape_glob(f"{path}/nodes")
    )
    return Detector(
        Forest.from_table(nodes_df, layout, ForestParams(**manifest["params"])),
        manifest["score_offset"],
    )


def save_feature_state(state: FeatureState, path: str) -> None:
    """Save the vocabulary, feature selection decisions and scalers."""
    manifest = {
        "decisions": list(map(asdict, state.decisions)),
        "scalers": list(map(asdict, state.scalers)),
        "categorical": state.categorical,
        "dropped_indicators": state.dropped_indicators,
    }
    _save_with_manifest(
        state.vocabulary.sparkSession,
        path,
        manifest,
        lambda: write_table(state.vocabulary, f"{path}/vocabulary"),
    )


def load_feature_state(spark: SparkSession, path: str) -> FeatureState:
    manifest = _load_manifest(spark, path, "vocabulary")
    return FeatureState(
        decisions=tuple(
            SelectionDecision(**fields) for fields in manifest["decisions"]
        ),
        scalers=tuple(Scaler(**fields) for fields in manifest["scalers"]),
        categorical=tuple(manifest["categorical"]),
        vocabulary=spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            files.escape_glob(f"{path}/vocabulary")
        ),
        dropped_indicators=tuple(manifest["dropped_indicators"]),
    )


def save_model(model: TransactionModel, path: str) -> None:
    """Save the detector and feature state needed to score new transactions."""
    _save_with_manifest(
        model.detector.forest.spark,
        path,
        {"parts": ["forest", "features"]},
        lambda: save_detector(model.detector, f"{path}/forest"),
        lambda: save_feature_state(model.state, f"{path}/features"),
    )


def load_model(spark: SparkSession, path: str) -> TransactionModel:
    _load_manifest(spark, path)
    return TransactionModel(
        load_feature_state(spark, f"{path}/features"),
        load_detector(spark, f"{path}/forest"),
    )


class ModelArchive:
    """Forests stored in two tables: one with a row per model, and one with a row per tree node across all models.

    A model with corrupt nodes is rejected. With ``allow_damaged``, those nodes are treated as leaves and written, along
    with any unreachable nodes, to a per-model table under ``quarantine_dir``, which defaults to a new directory.
    """

    def __init__(
        self,
        models_df: DataFrame,
        nodes_df: DataFrame,
        layout: MatrixLayout,
        allow_damaged: bool = False,
        quarantine_dir: str | None = None,
    ):
        self._models = models_df
        self._nodes = nodes_df
        self._layout = layout
        self._allow_damaged = allow_damaged
        self._quarantine_dir = resolve_output_dir(
            nodes_df.sparkSession, quarantine_dir, "damaged-nodes"
        )

    def entries(self, limit: int | None = None) -> list[Row]:
        """Return the rows of the model table, latest (highest ``model_id``) first."""
        sorted_df = self._models.orderBy(F.desc("model_id"))
        entries = sorted_df.take(limit) if limit else sorted_df.collect()
        if not entries:
            raise IncompleteModelError("The archive holds no model")
        return entries

    def load(self, entry: Row) -> Detector:
        """Load the detector for ``entry``. Raises if a tree is missing or the model uses a feature not in the layout."""
        params = ForestParams(
            entry.n_estimators, entry.max_samples, entry.contamination
        )
        nodes_df = self._nodes.filter(f"model_id = {entry.model_id}").drop("model_id")
        forest = Forest.from_table(nodes_df, self._layout, params, self._allow_damaged)
        if self._allow_damaged and len(
            invalid_nodes := find_invalid_nodes(forest.nodes)
        ):
            path = f"{self._quarantine_dir}/model_id={entry.model_id}"
            write_table(forest.spark.createDataFrame(invalid_nodes).coalesce(1), path)
            log.warning(
                "Model %d has %d damaged or unreachable nodes; see %s",
                entry.model_id,
                len(invalid_nodes),
                path,
            )
        return Detector(forest, entry.score_offset)

    def newest(self) -> Detector:
        return self.load(self.entries(1)[0])
