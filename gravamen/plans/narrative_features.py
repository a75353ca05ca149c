"""Compute sentiment, urgency and topic features for every usable narrative in a snapshot."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravamen.errors import MissingColumnsError, MissingInputError
from gravamen.functions.dates import parse_date
from gravamen.models.topics import (
    TopicModel,
    TopicSettings,
    assign_topics,
    fit_and_assign_topics,
    name_topics,
)
from gravamen.operators.marts import topic_summary
from gravamen.operators.narratives import clean_narratives, detect_urgency
from gravamen.operators.sentiment import label_sentiment, score_sentiment
from gravamen.operators.staging import stage_features
from gravamen.operators.terms import collect_stop_words, with_words
from gravamen.plans.overlap import overlapping
from gravamen.schemas import FEATURE_FIELDS, NARRATIVE
from gravamen.sources.csv_files import CsvExport
from gravamen.sources.snapshots import (
    filter_snapshot_files,
    latest_snapshot_name,
    read_snapshots,
)
from gravamen.sources.tables import task_count
from gravamen.storage.scratch import scratch_table

log = logging.getLogger(__name__)

REQUIRED_FIELDS = (
    "complaint_id",
    NARRATIVE,
    "date_received",
    "company",
    "product",
    "state",
)
FEATURES_EXPORT = "narrative_features"
SUMMARY_EXPORT = "topic_summary"
MODEL_FOLDER = "topic_model"


@dataclass(frozen=True)
class FeatureReport:
    """The exported features, their topic model, and row counts by sentiment and urgency."""

    features: DataFrame
    model: TopicModel
    by_sentiment: Counter[str]
    by_urgency: Counter[int]


def build_narrative_features(
    files: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    folder: str,
    topic_names: Mapping[int, str] | None = None,
    settings: TopicSettings = TopicSettings(),
    model: TopicModel | None = None,
    date_formats: Sequence[str] = (),
) -> FeatureReport:
    """Analyse the latest snapshot and overwrite the feature and topic exports under ``folder``.

    A topic model is fitted on these narratives unless a saved ``model`` is given, which keeps
    topic IDs and reviewed names valid. Raises if there is no snapshot, a required column is
    missing, or no narrative is usable.
    """
    spark = files.sparkSession
    documents = prepare_documents(_read_latest_snapshot(files), stop_words)
    if documents.isEmpty():
        raise MissingInputError("the newest snapshot has no usable narrative")
    model, features = narrative_features(
        documents, lexicon, topic_names, settings, model, date_formats
    )
    features = scratch_table(features, "features")
    summary = topic_summary(stage_features(features))
    with overlapping(spark) as submit:
        submit(model.save, spark, f"{folder}/{MODEL_FOLDER}")
        submit(CsvExport(spark, f"{folder}/{FEATURES_EXPORT}").replace, features)
        submit(CsvExport(spark, f"{folder}/{SUMMARY_EXPORT}").replace, summary)
        counts = features.groupBy("sentiment_label", "urgency_flag").count().collect()

    report = FeatureReport(features, model, Counter(), Counter())
    for label, flag, count in counts:
        report.by_sentiment[label] += count
        report.by_urgency[flag] += count
    log.info(
        "Sentiment: %s; urgency: %s", dict(report.by_sentiment), dict(report.by_urgency)
    )
    return report


def prepare_documents(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Materialize the usable narratives with their tokenized ``words`` and a ``document_id``.

    Complaint IDs may be duplicated or missing here. Writing the rows makes the generated IDs
    stable, so a task retry can't reassign them.
    """
    documents = with_words(clean_narratives(records), collect_stop_words(stop_words))
    documents_with_ids = documents.withColumn(
        "document_id", F.monotonically_increasing_id()
    )
    return scratch_table(documents_with_ids, "documents")


def narrative_features(
    documents: DataFrame,
    lexicon: DataFrame,
    topic_names: Mapping[int, str] | None = None,
    settings: TopicSettings = TopicSettings(),
    model: TopicModel | None = None,
    date_formats: Sequence[str] = (),
) -> tuple[TopicModel, DataFrame]:
    """Return the topic model and the fourteen feature columns for each prepared document.

    The only join is on the unique document ID and does not shuffle the narrative text.
    """
    flagged = detect_urgency(documents).drop(NARRATIVE)
    if model:
        with_topics = assign_topics(flagged, model)
    else:
        model, with_topics = fit_and_assign_topics(flagged, settings)
    sentiment = label_sentiment(score_sentiment(documents, lexicon, "document_id"))
    features = (
        name_topics(with_topics.join(sentiment, "document_id"), model, topic_names)
        .withColumn("date_received", parse_date("date_received", date_formats))
        .withColumn("month_start_date", F.trunc("date_received", "month"))
    )
    return model, features.selectExpr(*FEATURE_FIELDS)


def _read_latest_snapshot(files: DataFrame) -> DataFrame:
    name = latest_snapshot_name(files)
    snapshot = read_snapshots(filter_snapshot_files(files, name), REQUIRED_FIELDS)
    missing_columns = sorted(row.field for row in snapshot.missing_fields.collect())
    if missing_columns:
        raise MissingColumnsError(
            f"{name} lacks the columns {', '.join(missing_columns)}"
        )
    records = snapshot.records.filter(f"{NARRATIVE} IS NOT NULL")
    # Repartition to even out skewed file sizes; the shuffle costs far less than the text analysis.
    return records.repartition(task_count(records), "file_id", "record_no").select(
        *REQUIRED_FIELDS
    )
