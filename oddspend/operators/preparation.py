"""Fit and apply the encoding, feature selection and scaling that turn unscaled features into a feature matrix."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddspend.functions.literals import quote_identifier
from oddspend.operators import selection
from oddspend.operators.encoding import (
    FEATURE_NAME_SQL,
    indicator_name_sql,
    index_indicators,
    unpivot_categories,
)
from oddspend.operators.joins import lookup_join
from oddspend.operators.matrix import MatrixLayout, FeatureMatrix, assemble
from oddspend.operators.recipes import FeatureSet
from oddspend.operators.scaling import Scaler, fit_scalers
from oddspend.operators.statistics import create_local_df
from oddspend.runtime import run_concurrently, materialize_with_metrics

_IS_KEPT = "correlated_with IS NULL"


@dataclass(frozen=True)
class SelectionDecision:
    """Feature selection result for a numeric feature: ``kept``, ``low_variance`` or ``correlated``."""

    feature: str
    decision: str
    correlated_with: str | None = None


@dataclass(frozen=True)
class FeatureState:
    """Preprocessing state fitted on the training data, used to transform new data consistently.

    ``scalers`` lists the selected numeric features in matrix order. ``vocabulary`` has one row
    ``(column_pos, source_column, value, correlated_with)`` per indicator seen in training, and
    ``dropped_indicators`` holds the number of correlated indicators per categorical column.
    """

    decisions: tuple[SelectionDecision, ...]
    scalers: tuple[Scaler, ...]
    categorical: tuple[str, ...]
    vocabulary: DataFrame
    dropped_indicators: tuple[int, ...]

    @property
    def layout(self) -> MatrixLayout:
        return MatrixLayout(
            tuple(scaler.feature for scaler in self.scalers), self.categorical
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Assemble features for scoring. No join is needed because a forest ignores categories it never split on."""
        return assemble(
            df,
            (scaler.expression() for scaler in self.scalers),
            map(quote_identifier, self.categorical),
        )

    def matrix(
        self, df: DataFrame, ids: Sequence[str], row_count: int | None = None
    ) -> FeatureMatrix:
        """Build the feature matrix for fitting or explaining. Categories whose indicator was dropped become null."""
        df, category_exprs = self._without_dropped(df, ids)
        numeric_exprs = (scaler.expression() for scaler in self.scalers)
        return FeatureMatrix(
            assemble(df, numeric_exprs, category_exprs),
            tuple(ids),
            self.layout,
            row_count,
        )

    def transform_training_rows(self, df: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Return the scaled features (null if dropped) and the name of each selected indicator that equals 1."""
        df, category_exprs = self._without_dropped(df, ids)
        return df.selectExpr(*ids, *self._named_columns(category_exprs))

    def transform(self, df: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Transform new rows into the same columns as ``transform_training_rows``, plus ``unseen_values``."""
        category_exprs = [
            f"if(_is_kept{pos}, {quote_identifier(column)}, NULL)"
            for pos, column in enumerate(self.categorical)
        ]
        return self.with_unseen_values(df, ids).selectExpr(
            *ids, *self._named_columns(category_exprs), "unseen_values"
        )

    def with_unseen_values(self, df: DataFrame, ids: Sequence[str]) -> DataFrame:
        """Add ``unseen_values``, the number of category values in each row that are not in the vocabulary."""
        df = self._look_up(df, ids, self.vocabulary, range(len(self.categorical)))
        columns = enumerate(map(quote_identifier, self.categorical))
        unseen_exprs = (
            f"int({column} IS NOT NULL AND _is_kept{pos} IS NULL)"
            for pos, column in columns
        )
        return df.withColumn("unseen_values", F.expr(" + ".join(unseen_exprs)))

    def encode(
        self, transformed_df: DataFrame, ids: Sequence[str], feature_names_df: DataFrame
    ) -> DataFrame:
        """Return the selected numeric features in matrix order and the sparse one-hot vector ``indicators``.

        The vector is a struct ``(size, indices, values)`` indexed by ``feature_pos`` in ``feature_names_df``, the
        stored ``feature_names`` table. The output schema therefore does not depend on the vocabulary.
        """
        columns = [f"{column}_indicator" for column in self.categorical]
        for pos, column in enumerate(columns):
            positions_df = feature_names_df.filter(
                F.col("source_column") == self.categorical[pos]
            ).select("feature", "feature_pos")
            transformed_df = lookup_join(
                transformed_df,
                positions_df.toDF(column, f"_position{pos}"),
                [column],
                ids,
            )
        indices = f"array_compact(CAST(array({', '.join(f'_position{pos}' for pos in range(len(columns)))}) AS array<int>))"
        vector = f"struct({feature_names_df.count()} AS size, {indices} AS indices, array_repeat(1D, size({indices})) AS values)"
        return transformed_df.selectExpr(
            *ids, *map(quote_identifier, self.layout.numeric), f"{vector} AS indicators"
        )

    def kept_feature_count(self) -> int:
        return (
            len(self.scalers) + self.vocabulary.count() - sum(self.dropped_indicators)
        )

    def feature_names(self) -> DataFrame:
        """Return ``(feature_pos, feature, source_column)`` for the selected features in matrix order.

        ``source_column`` is null for numeric features.
        """
        spark = self.vocabulary.sparkSession
        numeric = list(enumerate(self.layout.numeric))
        selected_df = index_indicators(
            self.vocabulary.filter(_IS_KEPT), "feature_pos", start=len(numeric)
        )
        indicators_df = selected_df.selectExpr(
            "feature_pos", FEATURE_NAME_SQL, "source_column"
        )
        return create_local_df(
            spark, numeric, "feature_pos int, feature string, source_column string"
        ).union(indicators_df)

    def selection_report(self) -> DataFrame:
        """Return ``(feature_pos, feature, decision, correlated_with)`` for every candidate feature."""
        numeric_df = create_local_df(
            self.vocabulary.sparkSession,
            [(pos, *astuple(decision)) for pos, decision in enumerate(self.decisions)],
            "feature_pos int, feature string, decision string, correlated_with string",
        )
        indicators_df = index_indicators(
            self.vocabulary, "feature_pos", start=len(self.decisions)
        )
        decision = f"if({_IS_KEPT}, 'kept', 'correlated') AS decision"
        return numeric_df.union(
            indicators_df.selectExpr(
                "feature_pos", FEATURE_NAME_SQL, decision, "correlated_with"
            )
        )

    def _named_columns(self, category_exprs: Sequence[str]) -> list[str]:
        numeric_exprs = {
            decision.feature: "double(NULL)" for decision in self.decisions
        }
        numeric_exprs |= {
            scaler.feature: scaler.expression() for scaler in self.scalers
        }
        indicator_exprs = map(indicator_name_sql, self.categorical, category_exprs)
        return [
            *(
                f"{expr} AS {quote_identifier(feature)}"
                for feature, expr in numeric_exprs.items()
            ),
            *indicator_exprs,
        ]

    def _without_dropped(
        self, df: DataFrame, ids: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the joined DataFrame and one expression per categorical column that nulls out dropped indicators."""
        pruned_positions = [
            pos
            for pos, dropped_count in enumerate(self.dropped_indicators)
            if dropped_count
        ]
        category_exprs = [
            (
                f"nvl2(_is_kept{pos}, NULL, {quote_identifier(column)})"
                if pos in pruned_positions
                else quote_identifier(column)
            )
            for pos, column in enumerate(self.categorical)
        ]
        return (
            self._look_up(
                df, ids, self.vocabulary.filter(f"NOT {_IS_KEPT}"), pruned_positions
            ),
            category_exprs,
        )

    def _look_up(
        self,
        df: DataFrame,
        ids: Sequence[str],
        vocabulary_df: DataFrame,
        positions: Iterable[int],
    ) -> DataFrame:
        """Add ``_is_kept<position>`` for the categorical columns at ``positions``; null if not in ``vocabulary_df``."""
        for pos in positions:
            column = self.categorical[pos]
            lookup_df = (
                vocabulary_df.filter(f"column_pos = {pos}")
                .selectExpr("value", _IS_KEPT)
                .toDF(column, f"_is_kept{pos}")
            )
            df = lookup_join(df, lookup_df, [column], ids)
        return df


def fit_feature_state(features: FeatureSet) -> FeatureState:
    """Fit the vocabulary, feature selection and scalers."""
    df, config = features.rows, features.recipe
    if config.prune:
        return _fit_with_pruning(features)
    return FeatureState(
        decisions=tuple(
            SelectionDecision(feature, "kept") for feature in config.numeric
        ),
        scalers=tuple(fit_scalers(df, features.summaries)),
        categorical=config.categorical,
        vocabulary=unpivot_categories(
            df, config.categorical, "string(NULL) AS correlated_with"
        ).distinct(),
        dropped_indicators=(0,) * len(config.categorical),
    )


def _fit_with_pruning(features: FeatureSet) -> FeatureState:
    df, config = features.rows, features.recipe
    candidates = selection.filter_by_variance(features.summaries, config.min_variance)

    def build_vocabulary() -> tuple[DataFrame, list[int]]:
        indicators_df = selection.find_correlated_indicators(
            df, features.size, candidates, config.categorical, config.max_correlation
        )
        count_exprs = (
            f"count_if(column_pos = {pos} AND NOT {_IS_KEPT})"
            for pos in range(len(config.categorical))
        )
        return materialize_with_metrics(indicators_df, *count_exprs)

    (vocabulary_df, dropped_counts), scalers, correlated = run_concurrently(
        df.sparkSession,
        build_vocabulary,
        lambda: fit_scalers(df, candidates),
        lambda: selection.find_correlated_numeric(
            df, candidates, config.max_correlation
        ),
    )

    def get_decision(feature: str) -> SelectionDecision:
        if feature in correlated:
            return SelectionDecision(feature, "correlated", correlated[feature])
        return SelectionDecision(
            feature, "kept" if feature in candidates else "low_variance"
        )

    return FeatureState(
        decisions=tuple(map(get_decision, config.numeric)),
        scalers=tuple(scaler for scaler in scalers if scaler.feature not in correlated),
        categorical=config.categorical,
        vocabulary=vocabulary_df,
        dropped_indicators=tuple(dropped_counts),
    )
