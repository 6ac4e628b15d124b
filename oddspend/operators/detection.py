"""The end-to-end transaction model, combining the fitted feature state and the anomaly detector."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oddspend.functions.literals import double_literal, quote_identifier
from oddspend.functions.sentences import DEFAULT_NUM_REASONS
from oddspend.operators.explanation import with_explanations
from oddspend.operators.forest import Detector, ForestParams, fit_detector
from oddspend.operators.matrix import CATEGORICAL_ARRAY_COL, NUMERIC_ARRAY_COL
from oddspend.operators.preparation import FeatureState, fit_feature_state
from oddspend.operators.recipes import FeatureSet
from oddspend.schema import ANOMALY


@dataclass(frozen=True)
class TransactionModel:
    """Scores rows that contain the unscaled features, such as the output of ``features.with_all_features``."""

    state: FeatureState
    detector: Detector

    def score(self, rows: DataFrame) -> DataFrame:
        return self.detector.score(self.state.assemble(rows)).drop(
            NUMERIC_ARRAY_COL, CATEGORICAL_ARRAY_COL
        )

    def verdicts(self, rows: DataFrame) -> DataFrame:
        """Return each transaction's ID, user and timestamp with the model's threshold, score and label."""
        offset_expr = f"{double_literal(self.detector.offset)} AS score_offset"
        return self.score(rows).selectExpr(
            "txn_id",
            "user_id",
            "timestamp",
            offset_expr,
            "anomaly_score",
            "anomaly_label",
        )

    def explain(
        self, rows: DataFrame, ids: Sequence[str], top_n: int = DEFAULT_NUM_REASONS
    ) -> DataFrame:
        """Return the rows flagged as anomalies, each with a human-readable ``explanation``."""
        flagged = self.score(rows).filter(f"anomaly_label = {ANOMALY}")
        explained = with_explanations(
            self.state.matrix(flagged, ids).rows, self.detector.forest, top_n
        )
        return explained.select(*map(quote_identifier, flagged.columns), "explanation")


def fit_model(
    features: FeatureSet, params: ForestParams = ForestParams()
) -> tuple[TransactionModel, DataFrame]:
    """Fit the feature state and detector on ``features``. Return the model and the training rows it flags."""
    if features.size < 2:
        raise ValueError(
            f"A model needs at least two transactions with a user and a time, but got {features.size}"
        )
    state = fit_feature_state(features)
    detector, flagged = fit_detector(
        state.matrix(features.rows, features.ids, features.size), params
    )
    return TransactionModel(state, detector), flagged
