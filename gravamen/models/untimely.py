"""Predict the probability of a late response using an interpretable multiplicative model.

The model multiplies a base rate by one factor per feature (company, product, and so on). Each
factor is the ratio of observed to expected late responses, shrunk towards 1 where data is sparse
(empirical Bayes, Poisson-gamma). A feature that explains nothing beyond chance gets factors of 1.
Fitting takes one aggregation over the complaints and a few more over the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.operators.frames import create_local_df, union_all
from gravamen.operators.joins import lookup_join, measure_size
from gravamen.operators.ranking import with_totals
from gravamen.storage.scratch import checkpoint
from gravamen.storage.table import Table

# Features are limited to what is known on the day the complaint is received.
FEATURE_EXPRESSIONS = {
    "company": "company",
    "product": "concat_ws('|', product, sub_product)",
    "issue": "concat_ws('|', issue, sub_issue)",
    "state": "state",
    "channel": "submitted_via",
    "tags": "tags",
    "weekday": "dayname(received_date)",
}
# Companies specialize, so fit the company first and the other features on the residual.
FEATURE_STAGES = (
    ("company",),
    ("product", "issue", "state", "channel", "tags", "weekday"),
)
_BASE_RATE_KEY = "base_rate"
_FACTOR_SCHEMA = "input string, value string, factor double"


@dataclass(frozen=True)
class UntimelyModel:
    """A base rate and a table of (input, value, factor). Unlisted values default to a factor of 1."""

    base_rate: float
    factors: DataFrame

    @classmethod
    def fit(cls, enriched_df: DataFrame) -> UntimelyModel:
        """Train on the complaints whose timeliness is known."""
        cells_df = checkpoint(
            _with_features(enriched_df.filter("is_timely_response IS NOT NULL"))
            .groupBy(*map(_feature_column_name, FEATURE_EXPRESSIONS))
            .agg(
                *aliased_exprs(
                    complaints="count(*)", late="sum(untimely_response_flag)"
                )
            )
        )
        base_rate = cells_df.selectExpr("sum(late) / sum(complaints)").first()[0] or 0.0
        factor_dfs = [
            create_local_df(
                enriched_df.sparkSession,
                [(_BASE_RATE_KEY, "", base_rate)],
                _FACTOR_SCHEMA,
            )
        ]
        rates_df = cells_df.withColumn("_rate", F.lit(base_rate))
        for stage in FEATURE_STAGES:
            factor_dfs.append(checkpoint(_estimate_shrunk_factors(rates_df, stage)))
            if stage != FEATURE_STAGES[-1]:
                rates_df = _apply_factors(rates_df, factor_dfs[-1], stage)
        return cls(base_rate, union_all(factor_dfs))

    def save(self, path: str) -> None:
        Table(self.factors.sparkSession, path).replace(self.factors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UntimelyModel:
        factors_df = Table(spark, path).read()
        return cls(
            factors_df.filter(F.col("input") == _BASE_RATE_KEY).first().factor,
            factors_df,
        )

    def predict(self, enriched_df: DataFrame) -> DataFrame:
        """Add ``untimely_probability``, which is never null."""
        rates_df = _with_features(enriched_df).withColumn(
            "_rate", F.lit(self.base_rate)
        )
        rates_df = _apply_factors(rates_df, self.factors, list(FEATURE_EXPRESSIONS))
        # The rate can exceed 1. tanh bounds it, preserves the ranking and barely changes small rates.
        return rates_df.selectExpr(
            *enriched_df.columns, "tanh(_rate) AS untimely_probability"
        )


def evaluate_predictions(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and Brier score of the rows with a known outcome.

    Probabilities are rounded to six decimals, which limits the ranking to a million levels.
    """
    levels_df = (
        scored_df.filter("is_untimely IS NOT NULL")
        .groupBy(*aliased_exprs(level="round(untimely_probability, 6)"))
        .agg(
            *aliased_exprs(
                late="count_if(is_untimely)", on_time="count_if(NOT is_untimely)"
            )
        )
        .selectExpr(
            "*", "sum(on_time) OVER (ORDER BY level) - on_time / 2 AS outranked"
        )
    )
    return levels_df.agg(
        *aliased_exprs(
            untimely_rows="coalesce(sum(late), 0)",
            timely_rows="coalesce(sum(on_time), 0)",
            area_under_roc="try_divide(try_divide(sum(late * outranked), sum(late)), sum(on_time))",
            brier_score="sum(late * pow(1 - level, 2) + on_time * level * level) "
            "/ sum(late + on_time)",
        )
    )


def _feature_column_name(name: str) -> str:
    return f"_{name}"


def _with_features(enriched_df: DataFrame) -> DataFrame:
    feature_exprs = {
        _feature_column_name(name): f"coalesce(lower({sql}), '')"
        for name, sql in FEATURE_EXPRESSIONS.items()
    }
    return enriched_df.select("*", *aliased_exprs(**feature_exprs))


def _apply_factors(
    rates_df: DataFrame, factors_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Multiply ``_rate`` by the factor for each feature's value."""
    factors_size = measure_size(factors_df)
    for name in features:
        join_key = _feature_column_name(name)
        lookup_df = factors_df.filter(f"input = '{name}'").selectExpr(
            f"value AS {join_key}", "factor"
        )
        joined_df = lookup_join(
            rates_df,
            lookup_df,
            join_key,
            "left",
            factors_size if factors_size.fits_broadcast else None,
        )
        rates_df = joined_df.withColumn(
            "_rate", F.expr("_rate * coalesce(factor, 1)")
        ).drop("factor")
    return rates_df


def _estimate_shrunk_factors(cells_df: DataFrame, features: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {_feature_column_name(name)}" for name in features
    )
    counts_df = checkpoint(
        cells_df.selectExpr(
            f"stack({len(features)}, {stack_args}) AS (input, value)", "*"
        )
        .groupBy("input", "value")
        .agg(*aliased_exprs(observed="sum(late)", expected="sum(complaints * _rate)"))
    )
    # Estimate the variance of each feature's true factors: observed variance minus Poisson noise.
    variance_expr = "try_divide(sum(pow(observed - expected, 2) - expected), sum(expected * expected))"
    return (
        with_totals(counts_df, ["input"], spread=variance_expr)
        .filter("spread > 0")
        .selectExpr(
            "input",
            "value",
            "(1 + spread * observed) / (1 + spread * expected) AS factor",
        )
    )
