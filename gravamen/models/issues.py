"""Classify narratives by issue using multinomial naive Bayes on their cleaned words.

The model is a single table with an entry for each co-occurring word and issue. Scoring joins it to
the words of new narratives, so neither the vocabulary nor the issue list has to fit on one node.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.operators.joins import lookup_join_stored
from gravamen.storage.scratch import checkpoint
from gravamen.storage.table import Table

# Fixed-point units per nat. Logarithms are stored as integers so their sums are order-independent.
_UNITS = 2**30
# Probabilities are floored to this resolution so rounding error can't push their sum above 1.
_PROBABILITY_STEPS = 2**40
# Append one empty word to every narrative as a sentinel. Its entries hold the issue priors.
_WORDS = "explode(split(cleaned_narrative || ' ', ' ')) AS word"
# Target number of aggregation groups per scoring task: one per word and per issue of each narrative.
SUMS_PER_TASK = 500_000


@dataclass(frozen=True)
class IssueModel:
    """Naive Bayes model mapping each ``word`` to ``entries`` of ``issue`` and additive ``weight``.

    The empty word lists every issue with its log prior and ``per_word``, the cost per known word.
    """

    words: DataFrame

    @classmethod
    def fit(cls, cleaned_df: DataFrame, smoothing: float = 1.0) -> IssueModel:
        """Train on all rows with an ``issue`` and a ``cleaned_narrative``, including duplicates."""
        labelled_df = cleaned_df.filter("issue IS NOT NULL").selectExpr("issue", _WORDS)
        counts_df = checkpoint(labelled_df.groupBy("word", "issue").count())
        word_counts_df = counts_df.filter("word != ''")
        vocab_size = word_counts_df.select("word").distinct().count()
        priors_df = counts_df.groupBy("issue").agg(
            *aliased_exprs(
                word="''",
                weight="ln(sum(count) FILTER (WHERE word = ''))",
                per_word=f"ln(sum(count) FILTER (WHERE word != '') / {smoothing}D + {vocab_size})",
            )
        )
        likelihoods_df = word_counts_df.select(
            "issue",
            "word",
            *aliased_exprs(weight=f"ln(1 + count / {smoothing}D)", per_word="0D"),
        )
        fixed_point_exprs = (
            f"bigint(rint({name} * {_UNITS})) AS {name}"
            for name in ("weight", "per_word")
        )
        entries_expr = f"collect_list(struct(issue, {', '.join(fixed_point_exprs)}))"
        return cls(
            priors_df.union(likelihoods_df)
            .groupBy("word")
            .agg(*aliased_exprs(entries=entries_expr))
        )

    def save(self, path: str) -> None:
        Table(self.words.sparkSession, path).replace(self.words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IssueModel:
        return cls(Table(spark, path).read())

    def suggest(self, cleaned_df: DataFrame, key: str, count: int = 3) -> DataFrame:
        """Add the top ``suggested_issues`` and their ``probabilities``, breaking ties by name.

        ``cleaned_df`` must have a unique ``key`` and is read more than once. Unknown words are
        ignored. Both arrays are empty if the model has no issues. Each task scores a bounded number
        of complete narratives, so a larger input needs more tasks rather than more memory.
        """
        num_tasks = self._scoring_tasks(cleaned_df)
        partitioned_df = cleaned_df.repartition(num_tasks, key)
        word_counts_df = (
            partitioned_df.selectExpr(key, _WORDS).groupBy(key, "word").count()
        )
        # Restore partitioning by key after a shuffle join. Spark skips this if the model is broadcast.
        matched_df = lookup_join_stored(word_counts_df, self.words, "word").repartition(
            num_tasks, key
        )
        # Count each known word only on its first entry to avoid double counting.
        issue_sums_df = (
            matched_df.selectExpr(
                key, "word", "count", "posexplode(entries) AS (place, entry)"
            )
            .groupBy(key, "entry.issue")
            .agg(
                *aliased_exprs(
                    weight="sum(count * entry.weight)",
                    per_word="sum(entry.per_word)",
                    known="sum(IF(place = 0 AND word != '', count, 0))",
                )
            )
        )
        cost_expr = f"struct((known * it.per_word - it.weight) / {_UNITS} AS cost, it.issue AS issue)"
        probability_expr = (
            f"floor(it / total * {_PROBABILITY_STEPS}) / {_PROBABILITY_STEPS}"
        )
        top_issues_df = (
            issue_sums_df.groupBy(key)
            .agg(
                *aliased_exprs(
                    known="sum(known)",
                    issues="collect_list(struct(issue, weight, per_word))",
                )
            )
            .selectExpr(
                key, f"sort_array(transform(issues, it -> {cost_expr})) AS best"
            )
            .selectExpr(
                "*", "transform(best, it -> exp(best[0].cost - it.cost)) AS odds"
            )
            .selectExpr("*", "aggregate(odds, 0D, (total, it) -> total + it) AS total")
            .selectExpr(
                key,
                f"slice(best.issue, 1, {count}) AS suggested_issues",
                f"transform(slice(odds, 1, {count}), it -> {probability_expr}) AS probabilities",
            )
        )
        coalesced_cols = {
            name: F.coalesce(name, F.array()) for name in top_issues_df.columns[1:]
        }
        return partitioned_df.join(top_issues_df, key, "left").withColumns(
            coalesced_cols
        )

    def _scoring_tasks(self, cleaned_df: DataFrame) -> int:
        num_issues = (
            self.words.filter("word = ''").selectExpr("explode(entries)").count()
        )
        count_exprs = (
            "count(*)",
            "coalesce(sum(array_size(split(cleaned_narrative, ' '))), 0)",
        )
        num_rows, num_words = cleaned_df.selectExpr(*count_exprs).first()
        required_tasks = math.ceil((num_words + num_rows * num_issues) / SUMS_PER_TASK)
        return max(
            required_tasks, cleaned_df.sparkSession.sparkContext.defaultParallelism
        )


def evaluate_suggestions(suggested: DataFrame) -> DataFrame:
    """Return one row with the count, top-1 accuracy and top-k accuracy of rows that have an issue."""
    return suggested.filter("issue IS NOT NULL").agg(
        *aliased_exprs(
            rows="count(*)",
            suggested_first="avg(int(issue <=> get(suggested_issues, 0)))",
            suggested="avg(int(array_contains(suggested_issues, issue)))",
        )
    )
