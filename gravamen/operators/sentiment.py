"""Score narrative sentiment using a lexicon and five intensity heuristics.

The heuristics follow VADER (Hutto and Gilbert, 2014). Tokens are joined to the lexicon map-side,
so only the few relevant ones are shuffled, and no group is larger than one narrative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.functions.text import letter_tokens
from gravamen.operators.joins import broadcast_if_small
from gravamen.schemas import NARRATIVE

# Published VADER scoring constants.
ALL_CAPS_BOOST = 0.733
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
NEGATION_WINDOW = 3
CONTRAST_WORD = "but"
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05


def score_sentiment(
    df: DataFrame, lexicon: DataFrame, key: str, text_col: str = NARRATIVE
) -> DataFrame:
    """Return a ``sentiment_score`` from -1 to 1 per unique ``key``; 0 if no valence token matches.

    ``lexicon`` has a unique lower-case ``token``, its ``kind`` (valence, degree or negator) and
    its ``weight``.
    """
    # Sum in fixed point so opposite valences cancel to exactly 0 and get no exclamation boost.
    scaled_valence = "CAST(CAST(rint(valence * 1e12) AS BIGINT) AS DECIMAL(20, 0))"
    totals = (
        _with_valence(_extract_sentiment_tokens(df, lexicon, key, text_col), key)
        .groupBy(key)
        .agg(*aliased_exprs(total=f"sum({scaled_valence}) / 1e12", marks="max(marks)"))
    )
    exclamation_boost = (
        f"sign(total) * {EXCLAMATION_BOOST} * least(marks, {MAX_EXCLAMATIONS})"
    )
    return totals.withColumn(
        "strength", F.expr(f"coalesce(total + {exclamation_boost}, 0)")
    ).select(
        key,
        *aliased_exprs(
            sentiment_score=f"round(strength / sqrt(strength * strength + {NORMALIZATION_ALPHA}), 4)"
        ),
    )


def label_sentiment(
    scored: DataFrame, threshold: float = NEUTRAL_THRESHOLD
) -> DataFrame:
    """Add ``sentiment_label``. Only scores strictly within ``threshold`` of 0 are Neutral."""
    score = F.col("sentiment_score")
    label = (
        F.when(score >= threshold, "Positive")
        .when(score <= -threshold, "Negative")
        .otherwise("Neutral")
    )
    return scored.withColumn("sentiment_label", label)


def _extract_sentiment_tokens(
    df: DataFrame, lexicon: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Return lexicon and contrast tokens with their positions, and at least one row per narrative."""
    narratives = df.select(
        key,
        text_col,
        F.rlike(text_col, F.lit("[a-z]")).alias("has_lower_case"),
        (
            F.octet_length(text_col) - F.octet_length(F.replace(text_col, F.lit("!")))
        ).alias("marks"),
    )
    tokens = narratives.select(
        key,
        "has_lower_case",
        "marks",
        F.posexplode_outer(letter_tokens(text_col)).alias("place", "word"),
    ).withColumn("token", F.lower("word"))
    return (
        tokens.join(broadcast_if_small(lexicon), "token", "left")
        .filter(
            f"kind IS NOT NULL OR token = '{CONTRAST_WORD}' OR coalesce(place, 0) = 0"
        )
        .select(
            key,
            "marks",
            "place",
            "kind",
            "weight",
            *aliased_exprs(
                is_shouted="has_lower_case AND word NOT RLIKE '[a-z]'",
                contrast_place=f"IF(token = '{CONTRAST_WORD}', place, NULL)",
            ),
        )
    )


def _with_valence(tokens: DataFrame, key: str) -> DataFrame:
    """Add the context-adjusted ``valence`` of each valence token; null for other tokens."""
    ordered_window = Window.partitionBy(key).orderBy("place")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    token_struct = F.struct("place", "kind", "weight")
    # Any relevant token up to NEGATION_WINDOW positions back is at most that many rows back.
    lag_cols = {
        f"back{n}": F.lag(token_struct, n).over(ordered_window)
        for n in range(1, NEGATION_WINDOW + 1)
    }
    with_context = tokens.withColumns(
        {**lag_cols, "turn": F.min("contrast_place").over(full_window)}
    )

    caps_boost = f"IF(is_shouted, {ALL_CAPS_BOOST}D, 0)"
    degree_boost = (
        "IF(back1.kind = 'degree' AND back1.place = place - 1, back1.weight, 0)"
    )
    negation_factor = " * ".join(
        f"IF({name}.kind = 'negator' AND place - {name}.place <= {NEGATION_WINDOW}, {name}.weight, 1)"
        for name in lag_cols
    )
    contrast_factor = (
        f"CASE WHEN place < turn THEN {BEFORE_CONTRAST_WEIGHT}D "
        f"WHEN place > turn THEN {AFTER_CONTRAST_WEIGHT}D ELSE 1 END"
    )
    valence = f"(weight + sign(weight) * ({caps_boost} + {degree_boost})) * {negation_factor} * {contrast_factor}"
    return with_context.withColumn(
        "valence", F.expr(f"IF(kind = 'valence', {valence}, NULL)")
    )
