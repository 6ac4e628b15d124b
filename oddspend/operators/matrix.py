"""The feature matrix format used as model input."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from oddspend.functions.literals import quote_identifier

NUMERIC_ARRAY_COL = "_numbers"
CATEGORICAL_ARRAY_COL = "_categories"


@dataclass(frozen=True)
class MatrixLayout:
    """The column names of a feature matrix. Each categorical column represents one one-hot indicator per value."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame (``rows``) keyed by ``ids``, with its features in two array columns alongside any other columns."""

    rows: DataFrame
    ids: tuple[str, ...]
    layout: MatrixLayout
    known_size: int | None = None

    @cached_property
    def size(self) -> int:
        return self.rows.count() if self.known_size is None else self.known_size

    @classmethod
    def of_scaled_table(cls, df: DataFrame, id_col: str = "row_id") -> FeatureMatrix:
        """Build a matrix from an encoded, scaled table's numeric and boolean columns, except ``id_col`` and ``user_id``."""
        feature_cols = tuple(
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType | BooleanType)
            and field.name not in (id_col, "user_id")
        )
        return cls(
            assemble(df, map(quote_identifier, feature_cols)),
            (id_col,),
            MatrixLayout(feature_cols),
        )


def assemble(
    df: DataFrame, numeric_exprs: Iterable[str], categorical_exprs: Iterable[str] = ()
) -> DataFrame:
    """Add the numeric and categorical array columns from SQL expressions. Null numeric values are filled with 0."""
    numeric_sql = ", ".join(f"coalesce(double({expr}), 0D)" for expr in numeric_exprs)
    return df.selectExpr(
        "*",
        f"CAST(array({numeric_sql}) AS array<double>) AS {NUMERIC_ARRAY_COL}",
        f"CAST(array({', '.join(categorical_exprs)}) AS array<string>) AS {CATEGORICAL_ARRAY_COL}",
    )
