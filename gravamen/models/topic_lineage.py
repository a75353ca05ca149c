"""Track topics across model versions so that reviewed names are preserved after a refit.

Topic IDs are not stable across fits, so topics are matched by narrative overlap and term
similarity.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gravamen.functions.sql import aliased_exprs
from gravamen.models.topics import TopicModel, assign_topics
from gravamen.operators.frames import create_local_df
from gravamen.storage.scratch import checkpoint


def count_topic_transitions(
    documents_df: DataFrame, previous: TopicModel, current: TopicModel
) -> DataFrame:
    """Count the narratives for each pair of previous and current topics.

    A topic ID is null if the narrative has zero weight for every topic in that model.
    """
    main_topic_expr = "IF(array_max(topic_weights) > 0, topic_id, NULL)"
    assigned_df = assign_topics(
        documents_df.selectExpr("words", "words AS kept"), previous
    )
    assigned_df = assigned_df.selectExpr(
        "kept AS words", f"{main_topic_expr} AS previous_topic_id"
    )
    return (
        assign_topics(assigned_df, current)
        .groupBy("previous_topic_id", *aliased_exprs(topic_id=main_topic_expr))
        .agg(*aliased_exprs(shared_narratives="count(*)"))
    )


def propagate_topic_names(
    documents_df: DataFrame,
    previous: TopicModel,
    current: TopicModel,
    previous_names: Mapping[int, str] | None = None,
    min_share: float = 0.3,
    min_similarity: float = 0.3,
) -> DataFrame:
    """Return one row per link from a previous to a current topic, and one per unlinked topic.

    Two topics are linked if they share at least ``min_share`` of either one's narratives and the
    cosine similarity of their term weights is at least ``min_similarity``. ``status`` is:

    - ``merged`` if the current topic has multiple links, otherwise
    - ``split`` if the previous topic has multiple links, otherwise
    - ``continued`` for a one-to-one link, or ``new`` or ``gone`` for an unlinked topic.

    Only continued topics keep their names. The others are named by their keywords and flagged
    ``needs_review``.
    """
    spark = documents_df.sparkSession
    transitions_df = checkpoint(
        count_topic_transitions(documents_df, previous, current)
    )
    links_df = _link_topics(
        transitions_df,
        _cosine_similarities(previous, current),
        min_share,
        min_similarity,
    )
    previous_df = _get_topic_names(spark, previous, previous_names).toDF(
        "previous_topic_id", "previous_name"
    )
    current_df = _get_topic_names(spark, current).toDF("topic_id", "topic_keywords")
    sizes_df = transitions_df.groupBy("topic_id").agg(
        *aliased_exprs(narratives="sum(shared_narratives)")
    )
    status = """CASE WHEN topic_id IS NULL THEN 'gone'
                     WHEN previous_topic_id IS NULL THEN 'new'
                     WHEN sources > 1 THEN 'merged'
                     WHEN heirs > 1 THEN 'split'
                     ELSE 'continued' END"""
    return (
        links_df.join(previous_df, "previous_topic_id", "full")
        .join(current_df.join(sizes_df, "topic_id", "left"), "topic_id", "full")
        .withColumn("status", F.expr(status))
        .selectExpr(
            "topic_id",
            "previous_topic_id",
            "status",
            "IF(status = 'continued', previous_name, topic_keywords) AS topic_name",
            "previous_name",
            "status != 'continued' AS needs_review",
            "topic_keywords",
            "coalesce(narratives, 0) AS narratives",
            "coalesce(shared_narratives, 0) AS shared_narratives",
            "term_similarity",
        )
    )


def _link_topics(
    transitions_df: DataFrame,
    similarities: np.ndarray,
    min_share: float,
    min_similarity: float,
) -> DataFrame:
    """Return linked topic pairs with predecessor (``sources``) and successor (``heirs``) counts."""
    current_window = Window.partitionBy("topic_id")
    previous_window = Window.partitionBy("previous_topic_id")
    similarities_df = create_local_df(
        transitions_df.sparkSession,
        [
            (*pair, float(similarity))
            for pair, similarity in np.ndenumerate(similarities)
        ],
        "previous_topic_id int, topic_id int, term_similarity double",
    )
    shared_count = F.col("shared_narratives")
    smaller_topic_size = F.least(
        F.sum(shared_count).over(current_window),
        F.sum(shared_count).over(previous_window),
    )
    return (
        transitions_df.withColumn("share", shared_count / smaller_topic_size)
        .join(F.broadcast(similarities_df), ["previous_topic_id", "topic_id"])
        .filter(
            (F.col("share") >= min_share) & (F.col("term_similarity") >= min_similarity)
        )
        .withColumn("sources", F.count("*").over(current_window))
        .withColumn("heirs", F.count("*").over(previous_window))
    )


def _get_topic_names(
    spark: SparkSession, model: TopicModel, overrides: Mapping[int, str] | None = None
) -> DataFrame:
    """Return the ID and name of each non-empty topic."""
    topic_rows = [
        (i, name)
        for i, name in enumerate(model.names(overrides))
        if model.topics[i].any()
    ]
    return create_local_df(spark, topic_rows, "topic_id int, name string")


def _cosine_similarities(previous: TopicModel, current: TopicModel) -> np.ndarray:
    """Return the cosine similarity matrix, with shape (previous topics, current topics).

    Topics are unit vectors, so a dot product over the shared terms is sufficient.
    """
    _, previous_indices, current_indices = np.intersect1d(
        previous.vocabulary.terms, current.vocabulary.terms, return_indices=True
    )
    return previous.topics[:, previous_indices] @ current.topics[:, current_indices].T
