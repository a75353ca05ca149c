"""Explainable company risk score: a weighted sum of five scaled measures, bucketed into tiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravamen.functions.sql import literal, aliased_exprs
from gravamen.operators.joins import lookup_join
from gravamen.operators.ranking import with_totals


@dataclass(frozen=True)
class ScoreComponent:
    """A score component's output column name, source measure and weight."""

    name: str
    measure: str
    weight: Decimal


@dataclass(frozen=True)
class ScoreCard:
    """Weights and thresholds that map measures to a score from 0 to 100 and a tier."""

    components: tuple[ScoreComponent, ...] = (
        ScoreComponent("complaint_volume_score", "complaint_count", Decimal("0.45")),
        ScoreComponent("product_exposure_score", "distinct_products", Decimal("0.15")),
        ScoreComponent("issue_exposure_score", "distinct_issues", Decimal("0.20")),
        ScoreComponent("geography_exposure_score", "distinct_states", Decimal("0.10")),
        ScoreComponent("response_risk_score", "untimely_response_pct", Decimal("0.10")),
    )
    # (tier name, minimum score) pairs in ascending order.
    tiers: tuple[tuple[str, float], ...] = (("Low", 0), ("Medium", 40), ("High", 70))

    def __post_init__(self) -> None:
        weights = [component.weight for component in self.components]
        if sum(weights) != 1 or min(weights) < 0:
            raise ValueError("weights must not be negative and must add up to 1")
        thresholds = [threshold for _, threshold in self.tiers]
        if thresholds[:1] != [0] or thresholds != sorted(set(thresholds)):
            raise ValueError("tiers must start at 0 and rise")

    @property
    def tier_names(self) -> list[str]:
        return [name for name, _ in self.tiers]

    def score_sql(self, weights: Sequence[str] | None = None) -> str:
        """Build SQL for the weighted score of the unrounded components.

        ``weights`` optionally overrides the card's weights with SQL decimal expressions.
        """
        weights = weights or [f"{component.weight:f}" for component in self.components]
        weighted_sum = " + ".join(
            f"{weight} * {component.name}"
            for weight, component in zip(weights, self.components)
        )
        # The inner round removes last-digit error when repeating decimals sum to an exact half.
        return _round_score_sql(f"round({weighted_sum}, 16)")

    def tier_sql(self, score: str) -> str:
        cases = (
            f"WHEN {score} >= {threshold} THEN {literal(tier)}"
            for tier, threshold in self.tiers[::-1]
        )
        return f"CASE {' '.join(cases)} END"


def minmax_scale(
    df: DataFrame, columns: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``100 * (x - min) / (max - min)`` for each output name and measure in ``columns``.

    A constant measure scores 0. Measures have at most two decimal places. Results are decimals
    with a scale of 18, so later rounding is not affected by floating-point error.
    """
    bounds, scaled = {}, {}
    for name, measure in columns.items():
        value = f"CAST({measure} AS DECIMAL(16, 2))"
        min_col, max_col = f"_low_{name}", f"_high_{name}"
        bounds |= {min_col: f"min({value})", max_col: f"max({value})"}
        fraction = f"CAST(try_divide({value} - {min_col}, {max_col} - {min_col}) AS DECIMAL(21, 20))"
        scaled[name] = f"CAST(100 * coalesce({fraction}, 0) AS DECIMAL(21, 18))"
    return with_totals(df, by, **bounds).select(*df.columns, *aliased_exprs(**scaled))


def company_risk_score(
    company_risk: DataFrame, card: ScoreCard = ScoreCard(), by: Sequence[str] = ()
) -> DataFrame:
    """Add the component scores, ``risk_score`` and ``risk_tier``, scaling within each ``by`` group.

    The score is computed from the unrounded components, and the tier from the rounded score.
    """
    scaled = minmax_scale(
        company_risk,
        {component.name: component.measure for component in card.components},
        by,
    )
    score_exprs = {
        component.name: _round_score_sql(component.name)
        for component in card.components
    } | {"risk_score": card.score_sql()}
    scored = scaled.withColumns(
        {name: F.expr(sql) for name, sql in score_exprs.items()}
    )
    return scored.withColumn("risk_tier", F.expr(card.tier_sql("risk_score")))


def rank_scores(scored: DataFrame, by: Sequence[str], output_col: str) -> DataFrame:
    """Add each row's dense rank by ``risk_score`` within its group, largest first.

    Only a group's distinct scores are ranked, of which there are at most 10,001.
    """
    rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc("risk_score")))
    distinct_scores = scored.select(*by, "risk_score").distinct()
    return lookup_join(
        scored,
        distinct_scores.withColumn(output_col, rank.cast("long")),
        [*by, "risk_score"],
    )


def _round_score_sql(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DOUBLE)"
