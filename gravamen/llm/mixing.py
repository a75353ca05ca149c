"""Mix sources to target weights by upsampling and downsampling their documents.

Only built-in Spark expressions are used. Texts are never shuffled unless the sources table is too
large to broadcast, and skewed sources are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravamen.llm.batches import deterministic_uniform
from gravamen.operators.frames import unique_column_name
from gravamen.operators.joins import lookup_join
from gravamen.operators.ranking import number_rows
from gravamen.storage.scratch import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches the null source."""
    _require_non_negative([*weights.values(), default])
    map_args = (
        F.lit(x) for s, w in weights.items() if s is not None for x in (s, float(w))
    )
    mapped_weight = F.try_element_at(
        F.create_map(*map_args).cast("map<string, double>"), F.col("source")
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, default))).otherwise(
        mapped_weight
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    _require_non_negative(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "place")
        index = ((F.col("place") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("place")

    return assign_weights


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def compute_sampling_rates(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_rate: float = 2.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return ``source_size``, ``weight``, ``target`` and ``rate`` for each ``source``.

    Sizes and targets are word counts. ``budget`` times the total word count is allocated to sources
    by weight. Each target is capped at ``max_rate`` times the source size; the excess is
    redistributed to the other sources, or left unallocated if all are capped. Null is treated as a
    regular source. A source with no words or zero weight gets a target and rate of 0.
    """
    _require_non_negative([budget, max_rate])
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.sum(word_count(text)).alias("source_size")
    )
    sources = checkpoint(weighting(checkpoint(sizes)))
    limit = F.col("source_size") * float(max_rate)
    target = F.least(
        limit, F.col("weight") * _solve_words_per_weight(sources, budget, limit)
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns(
        {"target": target, "rate": F.least(rate, F.lit(float(max_rate)))}
    )


def assign_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, overwriting columns with those names.

    ``copies`` is the source's rate after stochastic rounding: the integer part, plus one with
    probability equal to the fractional part. The random value is a hash of the seed, key and text,
    so it is stable across reruns and task retries, still varies among rows with null keys, and is
    identical for duplicate rows. Sources missing from ``rates`` get zero copies.
    """
    join_key = unique_column_name("_source", docs)
    plan_col = unique_column_name("_plan", docs)
    rate_lookup = rates.select(
        _label("source").alias(join_key),
        F.struct("source_size", "target", "rate").alias(plan_col),
    )
    joined = lookup_join(
        docs.withColumn(join_key, _label(source)), rate_lookup, join_key, "left"
    )
    rate = F.coalesce(F.col(plan_col)["rate"], F.lit(0.0))
    has_extra_copy = deterministic_uniform(seed, key, text) < rate - F.floor(rate)
    new_columns = {
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "copies": F.floor(rate).cast("int") + has_extra_copy.cast("int"),
    }
    return joined.withColumns(new_columns).drop(join_key, plan_col)


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each row, unchanged, by its copy count from :func:`assign_copy_counts`.

    Null and empty texts are sampled like other rows from their source but contribute no words. All
    other columns are preserved regardless of name, and empty input gives empty output.
    """
    wrapped = docs.select(
        F.struct("*").alias("row"),
        F.col(key).alias("doc_id"),
        F.col(source).alias("source"),
        F.col(text).alias("text"),
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return (
        assign_copy_counts(wrapped, rates, seed).select("row", repeats).select("row.*")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float, limit: Column) -> float:
    """Find the words per unit of weight by water-filling until no more sources hit their limit."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = limit <= F.col("weight") * words_per_weight
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, limit).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _label(source: str) -> Column:
    """Build a null-safe join key, so that null sources match only each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("null"))


def _require_non_negative(values: Sequence[float]) -> None:
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError("weights, budgets and rates must be finite and not negative")
