"""Sensitivity of each company's risk score, rank and tier to the manually chosen weights."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.functions.sql import literal, aliased_exprs
from gravamen.operators.joins import lookup_join
from gravamen.operators.scoring import ScoreCard, minmax_scale
from gravamen.storage.scratch import checkpoint


def generate_weight_grid(
    card: ScoreCard, step_size: Decimal, max_steps: int
) -> list[tuple[Decimal, ...]]:
    """Return all valid weight vectors that shift each weight by at most ``max_steps`` steps."""
    offsets = range(-max_steps, max_steps + 1)
    candidates = (
        [component.weight + step_size * offset for offset in offsets]
        for component in card.components
    )
    return [
        weights
        for weights in product(*candidates)
        if sum(weights) == 1 and min(weights) >= 0
    ]


def score_sensitivity(
    company_risk_df: DataFrame,
    card: ScoreCard = ScoreCard(),
    step_size: Decimal = Decimal("0.05"),
    max_steps: int = 2,
) -> DataFrame:
    """Return each company's score and rank ranges and tier counts over the weight grid.

    The grid comes from :func:`generate_weight_grid`. Rank is 1 plus the number of companies with a
    higher rounded score. Companies with identical measures are scored once, which deduplicates the
    long tail of small ones. Only distinct rounded scores are ranked, at most 10,001 per weighting.
    """
    component_cols = [component.name for component in card.components]
    scaled_df = minmax_scale(
        company_risk_df,
        {component.name: component.measure for component in card.components},
    )
    companies_df = checkpoint(
        scaled_df.select("company_key", "company_name", *component_cols)
    )
    profiles_df = companies_df.groupBy(*component_cols).agg(
        *aliased_exprs(companies="count(*)")
    )
    profiles_df = checkpoint(
        profiles_df.withColumn("profile", F.monotonically_increasing_id())
    )

    weight_literals = (
        ", ".join(f"{w:f}" for w in vector)
        for vector in generate_weight_grid(card, step_size, max_steps)
    )
    grid_sql = ", ".join(f"array({weights})" for weights in weight_literals)
    num_partitions = int(
        profiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    scores_df = checkpoint(
        profiles_df.repartition(num_partitions, "profile")
        .selectExpr("*", f"posexplode(array({grid_sql})) AS (weighting, weights)")
        .withColumn(
            "score",
            F.expr(
                card.score_sql([f"weights[{i}]" for i in range(len(component_cols))])
            ),
        )
        .select("profile", "companies", "weighting", "score")
    )
    running_count_expr = "sum(tied) OVER (PARTITION BY weighting ORDER BY score DESC)"
    histogram_df = scores_df.groupBy("weighting", "score").agg(
        *aliased_exprs(tied="sum(companies)")
    )
    ranks_df = histogram_df.selectExpr(
        "weighting", "score", f"{running_count_expr} - tied + 1 AS rank"
    )
    agg_exprs = {
        "lowest_score": "min(score)",
        "highest_score": "max(score)",
        "best_rank": "min(rank)",
        "worst_rank": "max(rank)",
    } | {
        f"{tier.lower()}_weightings": f"int(count_if({card.tier_sql('score')} = {literal(tier)}))"
        for tier in reversed(card.tier_names)
    }
    ranked_df = lookup_join(scores_df, ranks_df, ["weighting", "score"])
    ranges_df = (
        ranked_df.groupBy("profile")
        .agg(*aliased_exprs(**agg_exprs))
        .join(profiles_df, "profile")
    )
    return (
        lookup_join(companies_df, ranges_df, component_cols)
        .withColumn("risk_score", F.expr(card.score_sql()))
        .withColumn("risk_tier", F.expr(card.tier_sql("risk_score")))
        .select("company_key", "company_name", "risk_score", "risk_tier", *agg_exprs)
    )
