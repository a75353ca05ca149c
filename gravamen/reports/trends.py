"""Monthly and quarterly trend reports for products, companies and topics.

Each window partition holds one entity's months or quarters, so the date range bounds its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gravamen.functions.dates import month_index
from gravamen.functions.sql import sql_literals, aliased_exprs
from gravamen.operators.marts import compute_risk_measures
from gravamen.operators.ranking import add_volume_rank, with_totals
from gravamen.operators.scoring import ScoreCard, company_risk_score
from gravamen.reports.common import fill_unknown, normalize_labels, explode_by_entity
from gravamen.storage.scratch import checkpoint


def product_monthly_growth(enriched_df: DataFrame) -> DataFrame:
    """Return each product's monthly complaint count and growth, zero-filling missing months."""
    counts_df = _monthly_counts(enriched_df, "product")
    date_range_df = with_totals(
        counts_df, first="min(month_start_date)", last="max(month_start_date)"
    )
    date_spine_df = (
        date_range_df.select("product", "first", "last")
        .distinct()
        .selectExpr(
            "*",
            "explode(sequence(0, CAST(months_between(last, first) AS INT))) AS offset",
        )
        .selectExpr("product", "add_months(first, offset) AS month_start_date")
    )
    monthly_df = date_spine_df.join(
        counts_df, ["product", "month_start_date"], "left"
    ).fillna(0)
    window = Window.partitionBy("product").orderBy("month_start_date")
    growth_template = "try_divide(100 * (complaint_count - {0}), {0})"
    return monthly_df.withColumns(
        {
            "previous_month_complaints": F.lag("complaint_count", 1).over(window),
            "year_ago_complaints": F.lag("complaint_count", 12).over(window),
        }
    ).select(
        "*",
        *aliased_exprs(
            month_over_month_growth_pct=growth_template.format(
                "previous_month_complaints"
            ),
            year_over_year_growth_pct=growth_template.format("year_ago_complaints"),
        ),
    )


def company_monthly_pattern(enriched_df: DataFrame) -> DataFrame:
    """Return each company's count, share and rank for every month in which it has complaints."""
    month_cols = ["month_start_date"]
    counts_df = _monthly_counts(enriched_df, "company")
    ranked_df = add_volume_rank(
        counts_df, "complaint_count", "month_rank", by=month_cols, total="month_total"
    )
    window = _monthly_window("company", "month_start_date")
    trailing_count = F.sum("complaint_count").over(window.rangeBetween(-2, 0))
    return ranked_df.select(
        "company",
        "month_start_date",
        "complaint_count",
        *aliased_exprs(month_share_pct="100 * complaint_count / month_total"),
        "month_rank",
        _lag_months("month_rank", 1, window).alias("previous_month_rank"),
        trailing_count.alias("trailing_three_month_count"),
    )


def quarterly_risk_tier_moves(
    fact_df: DataFrame, card: ScoreCard = ScoreCard()
) -> DataFrame:
    """Return each company's quarterly risk score and its quarter-over-quarter tier change."""
    dated_df = fact_df.filter("received_date IS NOT NULL").withColumn(
        "quarter_start_date", F.trunc("received_date", "quarter")
    )
    quarterly_df = checkpoint(
        compute_risk_measures(dated_df, "company_key", "quarter_start_date")
    )
    window = _monthly_window("company_key", "quarter_start_date")
    tier_delta_expr = " - ".join(
        f"array_position(array({sql_literals(card.tier_names)}), {tier_col})"
        for tier_col in ("risk_tier", "previous_risk_tier")
    )
    tier_move_expr = f"""CASE sign({tier_delta_expr})
        WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' ELSE 'new' END"""
    return (
        company_risk_score(quarterly_df, card, by=["quarter_start_date"])
        .select(
            "company_key",
            "quarter_start_date",
            "complaint_count",
            "risk_score",
            "risk_tier",
            _lag_months("risk_score", 3, window).alias("previous_risk_score"),
            _lag_months("risk_tier", 3, window).alias("previous_risk_tier"),
        )
        .withColumn("tier_move", F.expr(tier_move_expr))
    )


def untimely_change_drivers(enriched_df: DataFrame) -> DataFrame:
    """Decompose the monthly change in the untimely response rate by company and by product.

    ``rate_effect`` comes from the change in the entity's own rate, and ``mix_effect`` from the
    change in its share of complaints. Each is weighted by the two-month mean of the other factor,
    so there is no residual.
    """
    entity_cols = ["entity_type", "entity_name"]
    dated_df = normalize_labels(enriched_df).filter("received_month IS NOT NULL")
    monthly_df = (
        fill_unknown(
            explode_by_entity(dated_df, "received_month", "untimely_response_flag"),
            "entity_name",
        )
        .groupBy("received_month", *entity_cols)
        .agg(*aliased_exprs(n="count(*)", late="sum(untimely_response_flag)"))
    )
    # Emit each month twice: as the current period and as the next month's previous period.
    stack_expr = """stack(2, received_month, 0L, 0L, n, late,
        add_months(received_month, 1), n, late, 0L, 0L)
        AS (month_start_date, n0, late0, n1, late1)"""
    sum_exprs = aliased_exprs(
        **{name: f"sum({name})" for name in ("n0", "late0", "n1", "late1")}
    )
    paired_df = (
        monthly_df.selectExpr(*entity_cols, stack_expr)
        .groupBy("month_start_date", *entity_cols)
        .agg(*sum_exprs)
    )
    totals_df = with_totals(
        checkpoint(paired_df),
        ["month_start_date", "entity_type"],
        all0="sum(n0)",
        all1="sum(n1)",
    )
    ratio_exprs = aliased_exprs(
        w0="n0 / all0",
        w1="n1 / all1",
        r0="coalesce(try_divide(late0, n0), try_divide(late1, n1))",
        r1="coalesce(try_divide(late1, n1), try_divide(late0, n0))",
    )
    return (
        totals_df.filter("all0 > 0 AND all1 > 0")
        .select("*", *ratio_exprs)
        .selectExpr(
            "month_start_date",
            *entity_cols,
            "n1 AS complaint_count",
            "n0 AS previous_month_complaints",
            "100 * (r1 - r0) * (w0 + w1) / 2 AS rate_effect",
            "100 * (w1 - w0) * (r0 + r1) / 2 AS mix_effect",
        )
    )


def topic_monthly_trend(narratives_df: DataFrame) -> DataFrame:
    """Return monthly topic volume, share, growth, sentiment and urgency from the narrative mart."""
    counts_df = checkpoint(
        narratives_df.dropna(subset=["topic_id", "month_start_date"])
        .groupBy(
            "topic_id",
            *aliased_exprs(month_start_date="trunc(month_start_date, 'month')"),
        )
        .agg(
            *aliased_exprs(
                narratives="count(*)",
                negative_pct="100 * sum(negative_sentiment_flag) / count(*)",
                urgent_pct="100 * count_if(urgency_flag = 1) / count(*)",
            )
        )
    )
    previous_count = _lag_months(
        "narratives", 1, _monthly_window("topic_id", "month_start_date")
    )
    return (
        with_totals(counts_df, ["month_start_date"], month_total="sum(narratives)")
        .withColumn("previous", previous_count)
        .selectExpr(
            "topic_id",
            "month_start_date",
            "narratives",
            "100 * narratives / month_total AS month_share_pct",
            "coalesce(previous, 0) AS previous_month_narratives",
            "100 * (narratives - previous) / previous AS growth_pct",
            "negative_pct",
            "urgent_pct",
        )
    )


def _monthly_counts(enriched_df: DataFrame, group_col: str) -> DataFrame:
    return checkpoint(
        normalize_labels(enriched_df)
        .dropna(subset=[group_col, "received_month"])
        .groupBy(group_col, *aliased_exprs(month_start_date="received_month"))
        .agg(*aliased_exprs(complaint_count="count(*)"))
    )


def _monthly_window(partition_col: str, period_start_col: str) -> WindowSpec:
    return Window.partitionBy(partition_col).orderBy(month_index(period_start_col))


def _lag_months(column: str, months: int, window: WindowSpec) -> Column:
    """Lag ``column`` by exactly ``months`` calendar months; null if that period has no row."""
    return F.first(column).over(window.rangeBetween(-months, -months))
