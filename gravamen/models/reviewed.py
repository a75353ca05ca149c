"""A topic model with manually reviewed topic names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gravamen.errors import BadSettings
from gravamen.functions.sql import aliased_exprs
from gravamen.functions.strings import blank_to_null
from gravamen.models.topics import TopicModel
from gravamen.operators.terms import Vocabulary

# Limit the model's size because it is serialized and sent to every task.
MAX_TOPICS, MAX_ENTRIES = 200, 100_000


@dataclass(frozen=True)
class ReviewedTopics:
    """A topic model whose topic ``i`` maps to reviewed topic ``ids[i]``, with IDs in ascending order."""

    model: TopicModel
    ids: tuple[int, ...]
    names: Mapping[int, str]

    @classmethod
    def of(cls, reviewed_df: DataFrame) -> ReviewedTopics:
        """Build a model from a ``schemas.REVIEWED_TOPICS`` table without normalizing its weights.

        Names are trimmed, and blank names are treated as missing. The vocabulary contains the terms
        with a positive, finite IDF. Weights that aren't positive and finite are treated as 0. If a
        term has multiple values, the maximum is used.
        """
        topics_df = reviewed_df.select(
            "reviewed_topic_id", blank_to_null("reviewed_name")
        )
        max_valid_template = "max({0}) FILTER (WHERE {0} > 0 AND {0} < double('inf'))"
        entries = (
            reviewed_df.selectExpr("reviewed_topic_id", "inline(terms)")
            .filter("term IS NOT NULL")
            .groupBy("reviewed_topic_id", "term")
            .agg(
                *aliased_exprs(
                    idf=max_valid_template.format("idf"),
                    weight=max_valid_template.format("weight"),
                )
            )
            .take(MAX_ENTRIES + 1)
        )
        names_by_id = dict(topics_df.take(MAX_TOPICS + 1))
        if len(names_by_id) > MAX_TOPICS or len(entries) > MAX_ENTRIES:
            raise BadSettings(
                f"a model may have {MAX_TOPICS} topics and {MAX_ENTRIES} entries"
            )

        idf = dict(sorted((entry.term, entry.idf) for entry in entries if entry.idf))
        ids = sorted(names_by_id)
        index_by_term = {term: index for index, term in enumerate(idf)}
        # Topic assignment needs at least one topic, so an empty table yields one with no terms.
        weights = np.zeros((max(len(ids), 1), len(idf)))
        for entry in entries:
            if entry.weight and entry.term in index_by_term:
                weights[
                    ids.index(entry.reviewed_topic_id), index_by_term[entry.term]
                ] = entry.weight
        vocabulary = Vocabulary(tuple(idf), tuple(idf.values()))
        names_by_index = {
            index: names_by_id[topic_id]
            for index, topic_id in enumerate(ids)
            if names_by_id[topic_id]
        }
        return cls(
            TopicModel(vocabulary, weights, stop_reason="reviewed"),
            tuple(ids),
            names_by_index,
        )
