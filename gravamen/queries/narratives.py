"""Text analysis queries for complaint narratives: cleaning, sentiment, urgency, terms and phrases."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.errors import MissingColumnsError, MissingInputError
from gravamen.functions.dates import parse_date
from gravamen.functions.strings import blank_to_null
from gravamen.functions.text import BOILERPLATE
from gravamen.models.issues import IssueModel, evaluate_suggestions
from gravamen.operators import narratives, sentiment, terms
from gravamen.operators.frames import create_empty_df
from gravamen.operators.staging import cast_features
from gravamen.periods import CompleteMonths
from gravamen.plans import narrative_features
from gravamen.queries import inputs
from gravamen.reports.anomalies import emerging_terms
from gravamen.reports.common import fill_unknown
from gravamen.reports.estimates import frequent_phrases
from gravamen.schemas import FEATURE_ROWS, NARRATIVE
from gravamen.sources.tables import read_table
from gravamen.storage.journal import Journal
from gravamen.storage.scratch import new_scratch_path, scratch_table
from gravamen.storage.table import Table

log = logging.getLogger(__name__)


def clean_narratives(
    spark: SparkSession, data_dir: str, boilerplate: Sequence[str] = BOILERPLATE
) -> DataFrame:
    """Strip URLs, redaction masks, numbers and boilerplate, then drop narratives that are too short."""
    texts_df = inputs.texts(spark, data_dir, "complaint_id")
    return narratives.clean_narratives(texts_df, boilerplate=boilerplate).drop(
        NARRATIVE
    )


def narrative_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sentiment score from -1 to 1 and a label for each usable narrative."""
    usable_df = narratives.filter_usable_narratives(inputs.texts(spark, data_dir))
    lexicon_df = read_table(spark, data_dir, "sentiment_lexicon")
    return sentiment.label_sentiment(
        sentiment.score_sentiment(usable_df, lexicon_df, "raw_row_id")
    )


def narrative_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag usable narratives that mention fraud, legal action or other urgent harm."""
    usable_df = narratives.filter_usable_narratives(inputs.texts(spark, data_dir))
    return narratives.detect_urgency(usable_df).drop(NARRATIVE)


def narrative_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the topic model's unigram and bigram vocabulary."""
    table = Table(spark, new_scratch_path(spark, "vocabulary"))
    table.replace(terms.build_vocabulary(inputs.documents(spark, data_dir)))
    return table.read()


def narrative_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each narrative that contains it."""
    documents_df = scratch_table(inputs.documents(spark, data_dir), "documents")
    vocabulary = terms.Vocabulary.of(terms.build_vocabulary(documents_df))
    return terms.tfidf(documents_df, vocabulary, "raw_row_id")


def emerging_narrative_terms(
    spark: SparkSession, data_dir: str, run_date: date = inputs.RUN_DATE
) -> DataFrame:
    """Return the top 100 unigrams and bigrams by lift in the last three complete months."""
    documents_df = inputs.documents(spark, data_dir, "date_received")
    dated_df = documents_df.withColumn("received_date", parse_date("date_received"))
    return emerging_terms(dated_df, CompleteMonths(run_date, 3))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams in each product's narratives, with approximate counts."""
    documents_df = inputs.documents(spark, data_dir, "product")
    normalized_df = documents_df.withColumn(
        "product", F.lower(blank_to_null("product"))
    )
    phrases_df = frequent_phrases(fill_unknown(normalized_df, "product"), by="product")
    return phrases_df.withColumnRenamed("occurrences", "approx_count")


def build_narrative_features(
    spark: SparkSession, data_dir: str, topic_names: Mapping[int, str] | None = None
) -> DataFrame:
    """Build sentiment, urgency and topic features for the latest snapshot and export them as CSV.

    The result is empty if the snapshot is missing, lacks a required column or has no usable narratives.
    """
    try:
        return narrative_features.build_narrative_features(
            read_table(spark, data_dir, "snapshot_files"),
            read_table(spark, data_dir, "sentiment_lexicon"),
            read_table(spark, data_dir, "stop_words"),
            new_scratch_path(spark, "exports"),
            topic_names,
        ).features
    except (MissingInputError, MissingColumnsError) as exc:
        log.error("No features were built: %s", exc)
        return cast_features(create_empty_df(spark, FEATURE_ROWS)).drop("loaded_at")


def suggest_narrative_issues(
    spark: SparkSession, data_dir: str, scored_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Predict the three most likely issues for narratives outside the training set.

    The model is trained on labeled narratives received before ``scored_from``, then saved.
    ``needs_review`` is true when the recorded issue is null or not among the predictions.
    """
    texts_df = inputs.texts(spark, data_dir, "issue", "date_received")
    issue = F.lower(blank_to_null("issue"))
    is_training_row = (parse_date("date_received") < scored_from).eqNullSafe(
        True
    ) & issue.isNotNull()
    columns = (
        "raw_row_id",
        "cleaned_narrative",
        issue.alias("issue"),
        is_training_row.alias("teaches"),
    )
    cleaned_df = scratch_table(
        narratives.clean_narratives(texts_df).select(*columns), "issue-texts"
    )
    IssueModel.fit(cleaned_df.filter("teaches")).save(
        path := new_scratch_path(spark, "issue-model")
    )
    suggestions_df = IssueModel.load(spark, path).suggest(
        cleaned_df.filter("NOT teaches"), "raw_row_id"
    )
    flagged_df = suggestions_df.drop("cleaned_narrative", "teaches").selectExpr(
        "*",
        "issue IS NULL OR NOT array_contains(suggested_issues, issue) AS needs_review",
    )
    flagged_df = scratch_table(flagged_df, "suggested-issues")
    metrics = evaluate_suggestions(flagged_df).first().asDict()
    Journal(spark, f"{path}/_quality").add(metrics)
    log.info("Suggestion quality: %s", metrics)
    return flagged_df
