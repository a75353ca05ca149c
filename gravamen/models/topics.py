"""Fit, save and load topic models, and assign topics to narratives."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravamen.errors import BadSettings
from gravamen.functions.sql import sql_literals, aliased_exprs
from gravamen.models.directions import TruncatedSVD, compute_truncated_svd
from gravamen.models.factorization import STANDARD_SHARE, factorize, solve_topic_weights
from gravamen.models.matrix import SparseRows, TermMatrix
from gravamen.operators.frames import create_local_df
from gravamen.operators.terms import (
    Vocabulary,
    VocabularyLimits,
    build_vocabulary,
    tfidf_vectors,
)
from gravamen.storage.journal import Journal
from gravamen.storage.scratch import checkpoint
from gravamen.storage.table import Table

log = logging.getLogger(__name__)

NUM_KEYWORDS = 8
# The SVD only initializes the fit, so a loose tolerance is enough.
_SVD_TOLERANCE = 0.05
# Round so that terms that always co-occur get identical weights, regardless of summation order.
_WEIGHT_DECIMALS = 10


@dataclass(frozen=True)
class TopicSettings:
    """Hyperparameters for fitting a topic model."""

    topics: int = 6
    seed: int = 42
    max_iterations: int = 400
    tolerance: float = 1e-4
    vocabulary: VocabularyLimits = VocabularyLimits()

    def __post_init__(self) -> None:
        if min(self.topics, self.max_iterations) < 1:
            raise BadSettings("a fit needs at least one topic and one iteration")


@dataclass(frozen=True)
class TopicModel:
    """A vocabulary and one row of non-negative term weights per topic. Fitted rows have unit norm.

    ``share_reached`` is the explained sum of squares relative to the best possible at the same rank.
    """

    vocabulary: Vocabulary
    topics: np.ndarray
    errors: tuple[float, ...] = ()
    stop_reason: str = ""
    share_reached: float | None = None

    def heaviest_terms(
        self, num_terms: int = NUM_KEYWORDS
    ) -> list[list[tuple[str, float]]]:
        """Return each topic's top terms with their weights, breaking ties by ascending term."""
        return [
            [
                (self.vocabulary.terms[i], float(weights[i]))
                for i in sorted_indices[:num_terms]
            ]
            for weights, sorted_indices in zip(
                self.topics, np.argsort(-self.topics, kind="stable")
            )
        ]

    def keywords(self) -> list[str]:
        """Return each topic's top terms as a comma-separated string."""
        return [", ".join(term for term, _ in terms) for terms in self.heaviest_terms()]

    def names(self, overrides: Mapping[int, str] | None = None) -> list[str]:
        """Return each topic's name from ``overrides``, falling back to its keywords."""
        return [
            (overrides or {}).get(topic_id) or keywords or f"Topic {topic_id}"
            for topic_id, keywords in enumerate(self.keywords())
        ]

    def save(self, spark: SparkSession, path: str) -> Table:
        """Save the terms, IDF and topic weights as one table, along with the fit metadata."""
        table = Table(spark, path)
        metadata = {
            name: getattr(self, name)
            for name in ("errors", "stop_reason", "share_reached")
        }
        _save_weights(table, self.vocabulary, self.topics, metadata)
        return table

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load the latest model saved at ``path``."""
        vocabulary, weights, metadata = _load_weights(Table(spark, path))
        fit_summary = (
            tuple(metadata["errors"]),
            metadata["stop_reason"],
            metadata.get("share_reached"),
        )
        return cls(vocabulary, weights, *fit_summary)


@dataclass(frozen=True)
class TopicInitialization:
    """A corpus's vocabulary and the truncated SVD of its TF-IDF matrix."""

    vocabulary: Vocabulary
    directions: TruncatedSVD

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the terms, IDF and each SVD component's term weights as one table."""
        svd = self.directions
        metadata = {
            "values": svd.singular_values.tolist(),
            "total_squares": svd.total_squares,
        }
        _save_weights(Table(spark, path), self.vocabulary, svd.term_weights, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicInitialization:
        vocabulary, weights, metadata = _load_weights(Table(spark, path))
        singular_values = np.array(metadata["values"])
        return cls(
            vocabulary,
            TruncatedSVD(singular_values, weights, metadata["total_squares"]),
        )

    def spectrum(self, spark: SparkSession) -> DataFrame:
        """Return each component's singular value and the share of the matrix that it explains."""
        singular_values = self.directions.singular_values
        shares = self.directions.explained_shares
        return create_local_df(
            spark,
            zip(
                range(1, len(singular_values) + 1),
                singular_values.tolist(),
                shares.tolist(),
            ),
            "component_no int, singular_value double, explained_share double",
        )


def compute_initialization(
    documents: DataFrame, settings: TopicSettings = TopicSettings()
) -> TopicInitialization:
    """Build the vocabulary of ``documents`` and a truncated SVD with one component per topic."""
    vocabulary, vectors_df = _vectorize(documents.select("words"), settings)
    with TermMatrix(vectors_df, len(vocabulary.terms)) as matrix:
        return TopicInitialization(
            vocabulary, compute_truncated_svd(matrix, settings.topics, settings.seed)
        )


def fit_topics(
    documents: DataFrame,
    settings: TopicSettings = TopicSettings(),
    start: TopicInitialization | None = None,
) -> TopicModel:
    """Fit a vocabulary and topics on all ``documents``. The ``words`` column is read twice.

    Pass a ``start`` computed from the same documents and settings to skip the initialization passes.
    """
    words_df = documents.select("words")
    if start is None:
        return _fit_topic_model(*_vectorize(words_df, settings), settings)
    vectors_df = tfidf_vectors(words_df, start.vocabulary)
    return _fit_topic_model(start.vocabulary, vectors_df, settings, start.directions)


def assign_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Replace ``words`` with each narrative's topic weights, without a shuffle.

    Adds ``known_terms``, ``topic_weights``, ``topic_id`` (highest weight, lowest ID on ties)
    and ``unexplained_share``, which is null for a narrative with no known terms.
    """
    return _add_topic_weights(tfidf_vectors(documents, model.vocabulary), model.topics)


def fit_and_assign_topics(
    documents: DataFrame, settings: TopicSettings = TopicSettings()
) -> tuple[TopicModel, DataFrame]:
    """Combine :func:`fit_topics` and :func:`assign_topics`, computing TF-IDF only once."""
    vocabulary, vectors_df = _vectorize(documents, settings)
    vectors_df = checkpoint(vectors_df.drop("frequencies"))
    model = _fit_topic_model(vocabulary, vectors_df, settings)
    return model, _add_topic_weights(vectors_df, model.topics)


def name_topics(
    assigned_df: DataFrame, model: TopicModel, names: Mapping[int, str] | None = None
) -> DataFrame:
    """Add the ``topic_name`` and ``topic_keywords`` of each row's ``topic_id``."""
    return assigned_df.select(
        "*",
        *aliased_exprs(
            topic_name=f"array({sql_literals(model.names(names))})[topic_id]",
            topic_keywords=f"array({sql_literals(model.keywords())})[topic_id]",
        ),
    )


def describe_topics(assigned_df: DataFrame, model: TopicModel, key: str) -> DataFrame:
    """Return each topic's keywords, narrative count and the ``key`` of its top-weighted narrative."""
    description_rows = [
        (topic_id, keywords, [weight for _, weight in terms])
        for topic_id, (keywords, terms) in enumerate(
            zip(model.keywords(), model.heaviest_terms())
        )
        if terms
    ]
    descriptions_df = create_local_df(
        assigned_df.sparkSession,
        description_rows,
        "topic_id int, topic_keywords string, keyword_weights array<double>",
    )
    weights_df = assigned_df.selectExpr(
        key,
        "topic_id AS main_topic_id",
        "posexplode(topic_weights) AS (topic_id, weight)",
    )
    topic_stats_df = weights_df.groupBy("topic_id").agg(
        *aliased_exprs(
            narratives="count_if(topic_id = main_topic_id)",
            example_row_id=f"min_by({key}, struct(-weight, {key}))",
        )
    )
    return F.broadcast(descriptions_df).join(topic_stats_df, "topic_id")


def _vectorize(
    documents: DataFrame, settings: TopicSettings
) -> tuple[Vocabulary, DataFrame]:
    vocabulary = Vocabulary.of(build_vocabulary(documents, settings.vocabulary))
    return vocabulary, tfidf_vectors(documents, vocabulary)


def _fit_topic_model(
    vocabulary: Vocabulary,
    vectors_df: DataFrame,
    settings: TopicSettings,
    start: TruncatedSVD | None = None,
) -> TopicModel:
    num_topics, seed = settings.topics, settings.seed
    with TermMatrix(vectors_df, len(vocabulary.terms)) as matrix:
        start = start or compute_truncated_svd(matrix, num_topics, seed, _SVD_TOLERANCE)
        fit = factorize(
            matrix, start, num_topics, seed, settings.max_iterations, settings.tolerance
        )
    share = None
    reason = fit.stop_reason
    level = logging.INFO
    if fit.errors:
        share = float(
            (start.total_squares - fit.errors[-1]) / np.sum(start.singular_values**2)
        )
        if share < STANDARD_SHARE:
            reason = f"{reason} below the standard, at {share:.1%}"
            level = logging.WARNING
    log.log(level, "Topic fit stopped after %d iterations: %s", len(fit.errors), reason)
    weights = fit.topics.round(_WEIGHT_DECIMALS)
    return TopicModel(vocabulary, weights, tuple(fit.errors), reason, share)


def _add_topic_weights(vectors_df: DataFrame, topics: np.ndarray) -> DataFrame:
    @F.arrow_udf("topic_weights array<double>, topic_id int, unexplained_share double")
    def infer_topics(term_indices: pa.Array, weights: pa.Array) -> pa.Array:
        rows = SparseRows(term_indices, weights)
        topic_weights, errors = solve_topic_weights(rows, topics)
        offsets = np.arange(rows.count + 1, dtype=np.int32) * len(topics)
        columns = {
            "topic_weights": pa.ListArray.from_arrays(offsets, topic_weights.T.ravel()),
            "topic_id": pa.array(topic_weights.argmax(axis=0), pa.int32()),
            "unexplained_share": pa.array(
                errors.clip(0, 1), mask=rows.squared_norms() == 0
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), names=list(columns))

    return (
        vectors_df.withColumn("mix", infer_topics("term_indices", "weights"))
        .selectExpr("*", "size(term_indices) AS known_terms", "mix.*")
        .drop("term_indices", "frequencies", "weights", "mix")
    )


def _save_weights(
    table: Table, vocabulary: Vocabulary, weights: np.ndarray, metadata: dict
) -> None:
    """Write one row per term. Metadata is written first so every published version has it."""
    _metadata_journal(table, table.version().number + 1).add(
        metadata | {"vectors": len(weights)}
    )
    rows = zip(
        range(len(vocabulary.terms)),
        vocabulary.terms,
        vocabulary.idf,
        weights.T.tolist(),
    )
    schema = "term_index int, term string, idf double, weights array<double>"
    table.replace(create_local_df(table.spark, rows, schema).coalesce(1))


def _load_weights(table: Table) -> tuple[Vocabulary, np.ndarray, dict]:
    rows = sorted(table.read().collect())
    metadata = _metadata_journal(table, table.version().number).entries()[-1]
    vocabulary = Vocabulary(
        tuple(row.term for row in rows), tuple(row.idf for row in rows)
    )
    weights = np.array([row.weights for row in rows]).reshape(
        len(rows), metadata["vectors"]
    )
    return vocabulary, weights.T.copy(), metadata


def _metadata_journal(table: Table, version: int) -> Journal:
    return Journal(table.spark, f"{table.path}/_facts/{version}")
