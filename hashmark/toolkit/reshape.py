"""Unpivot numeric columns into rows, so that one small aggregation covers all of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` into rows with the `keep` columns, `feature_idx` and `value`. NaN becomes null."""
    columns_sql = ", ".join(f"double(`{name}`)" for name in features)
    # The higher-order function also keeps the wide row out of whole-stage codegen, whose loop would otherwise
    # be too large for the JVM to compile.
    values_sql = f"transform(cast(array({columns_sql}) AS array<double>), value -> nanvl(value, NULL))"
    return (
        df.selectExpr(*keep, f"{values_sql} AS _values")
        .selectExpr(*keep, "posexplode_outer(_values) AS (feature_idx, value)")
        .filter("feature_idx IS NOT NULL")
    )


def aggregate_features(
    df: DataFrame,
    features: Sequence[str],
    agg_exprs: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `value` per group and `feature`. The SQL `agg_exprs` may also reference non-feature columns."""
    keep = [f"`{name}`" for name in df.columns if name not in features]
    aggregated_df = (
        stack_features(df, features, keep)
        .groupBy(*by, "feature_idx")
        .agg(*map(F.expr, agg_exprs))
    )
    feature_sql = f"{feature_name_sql(features, 'feature_idx')} AS feature"
    return aggregated_df.selectExpr(
        *(
            feature_sql if column == "feature_idx" else column
            for column in aggregated_df.columns
        )
    )


def feature_name_sql(features: Sequence[str], index_col: str) -> str:
    """Return SQL that looks up a feature name by the zero-based index in `index_col`."""
    return (
        f"cast(array({', '.join(map(repr, features))}) AS array<string>)[{index_col}]"
    )
