"""Topic modeling queries: fit, describe and apply topic models on complaint narratives."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gravamen.models import topic_lineage, topics
from gravamen.plans.overlap import overlapping
from gravamen.queries import inputs
from gravamen.storage.scratch import new_scratch_path, scratch_table

# Training cutoff for the previous model: rows ingested on or after this date are new data.
NEW_LOADS_FROM = date(2026, 6, 1)


def topic_start_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six singular values of the document-term matrix and save their term weights.

    Together they give an upper bound on what any six-topic model can explain.
    """
    initialization = topics.compute_initialization(
        _materialize_documents(spark, data_dir)
    )
    initialization.save(spark, new_scratch_path(spark, "topic-start"))
    return initialization.spectrum(spark)


def fit_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a six-topic model on all narratives, and return each topic's term weights."""
    model = topics.fit_topics(_materialize_documents(spark, data_dir))
    model_df = model.save(spark, new_scratch_path(spark, "topic-model")).read()
    weights = model_df.selectExpr("term", "posexplode(weights) AS (topic_id, weight)")
    return weights.select("topic_id", "term", "weight")


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's keywords, size and most representative narrative for manual labeling."""
    model, assignments = topics.fit_and_assign_topics(
        _materialize_documents(spark, data_dir)
    )
    return topics.describe_topics(assignments, model, "raw_row_id")


def assign_topics(
    spark: SparkSession, data_dir: str, names: Mapping[int, str] | None = None
) -> DataFrame:
    """Return the topic distribution, dominant topic and topic name for each usable narrative."""
    model, assignments = topics.fit_and_assign_topics(
        _materialize_documents(spark, data_dir)
    )
    return topics.name_topics(assignments, model, names).drop(
        "unexplained_share", "topic_keywords"
    )


def apply_saved_topic_model(
    spark: SparkSession, data_dir: str, new_from: date = NEW_LOADS_FROM
) -> DataFrame:
    """Assign topics to newly ingested narratives using a saved model fitted on earlier loads."""
    documents = _materialize_documents(spark, data_dir, "ingested_at")
    is_before_cutoff = inputs.ingested_before(new_from)
    path = new_scratch_path(spark, "topic-model")
    topics.fit_topics(documents.filter(is_before_cutoff)).save(spark, path)
    new_documents = documents.filter(~is_before_cutoff).drop("ingested_at")
    return topics.assign_topics(new_documents, topics.TopicModel.load(spark, path))


def carry_topic_names(
    spark: SparkSession,
    data_dir: str,
    new_from: date = NEW_LOADS_FROM,
    reviewed_names: Mapping[int, str] | None = None,
) -> DataFrame:
    """Match topics from earlier loads to a model refitted on all loads and propagate names."""
    documents = _materialize_documents(spark, data_dir, "ingested_at")
    with overlapping(spark) as submit:
        previous = submit(
            topics.fit_topics, documents.filter(inputs.ingested_before(new_from))
        )
        current = topics.fit_topics(documents)
    return topic_lineage.propagate_topic_names(
        documents, previous.result(), current, reviewed_names
    )


def _materialize_documents(
    spark: SparkSession, data_dir: str, *carried: str
) -> DataFrame:
    """Materialize the cleaned narratives so later passes don't recompute them."""
    return scratch_table(inputs.documents(spark, data_dir, *carried), "documents")
