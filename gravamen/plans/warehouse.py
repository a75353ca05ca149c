"""Build the warehouse: three views and fourteen tables over the raw complaint and feature tables."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from gravamen.errors import GateFailed, MissingInputError
from gravamen.functions.sql import identifier, literal, aliased_exprs
from gravamen.operators import cells, marts, scoring, staging, star
from gravamen.operators.colocation import SALT, SaltedBuckets
from gravamen.operators.frames import require_columns, create_local_df, union_all
from gravamen.operators.key_filter import BloomFilter, key_hash
from gravamen.plans import descriptions
from gravamen.plans.overlap import overlapping
from gravamen.quality.gates import date_gate
from gravamen.schemas import FEATURE_FIELDS, RAW_COMPLAINTS
from gravamen.storage.catalog import CatalogSchema
from gravamen.storage.scratch import scratch_table
from gravamen.storage.table import BucketedWrite, Table

RAW = "raw_complaints"
FEATURES = "load_narrative_features"
FACT = "complaint_fact"
SOURCE_COLUMNS = {RAW: RAW_COMPLAINTS.names, FEATURES: (*FEATURE_FIELDS, "loaded_at")}

Sources = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Relation:
    """Definition of a view, table or intermediate step: its build function and dependencies."""

    kind: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    # Relations referenced by foreign keys. They are built in the same run but don't block this one.
    parents: tuple[str, ...] = ()


def _view(build: Callable[..., DataFrame], *inputs: str) -> Relation:
    return Relation("view", build, inputs)


def _table(build: Callable[..., DataFrame], *inputs: str) -> Relation:
    return Relation("table", build, inputs)


def _risk_table(build_mart: Callable[..., DataFrame], dimension: str) -> Relation:
    return Relation("table", build_mart, ("cells",), (dimension,))


def _build_date_dimension(summed: DataFrame) -> DataFrame:
    return star.date_dimension(cells.received_dates(summed))


RELATIONS = {
    "stage_complaints": _view(staging.stage_complaints, RAW),
    "enrich_complaints": _view(staging.enrich_complaints, "stage_complaints"),
    "stage_narrative_features": _view(staging.stage_features, FEATURES),
    "complaint_fact": _table(star.complaint_fact, "enrich_complaints"),
    "company_dimension": _table(star.company_dimension, "cells"),
    "product_dimension": _table(star.product_dimension, "cells"),
    "issue_dimension": _table(star.issue_dimension, "cells"),
    "geography_dimension": _table(star.geography_dimension, "cells"),
    "channel_dimension": _table(star.channel_dimension, "cells"),
    "date_dimension": _table(_build_date_dimension, "cells"),
    "company_risk": _risk_table(marts.company_risk, "company_dimension"),
    "product_risk": _risk_table(marts.product_risk, "product_dimension"),
    "issue_risk": _risk_table(marts.issue_risk, "issue_dimension"),
    "geography_risk": _risk_table(marts.geography_risk, "geography_dimension"),
    "monthly_trend": _table(marts.monthly_trend, "cells"),
    "company_risk_score": _table(scoring.company_risk_score, "company_risk"),
    "narrative_mart": _table(
        marts.narrative_mart, "stage_narrative_features", "complaint_fact"
    ),
}
# The raw table is pre-aggregated once into a scratch table that feeds eleven of the tables.
_STEPS = RELATIONS | {
    "cells": Relation("step", cells.warehouse_cells, ("enrich_complaints",))
}
PARTITIONS = {FACT: "received_month"}
# Approximate number of fact rows per task in the join to the features.
ROWS_PER_BUCKET = 4_000_000
_ROWS_PER_WRITER = 30_000


class Warehouse:
    """The relations stored under ``folder``, built from the ``RAW`` and ``FEATURES`` sources.

    If ``schema`` is set, the tables are also registered under that schema in the session catalog.
    ``date_formats`` are tried after the default date formats.

    The fact table is partitioned by month and bucketed by complaint ID, so the shuffle that sizes
    its files also distributes the rows for every later join to the features.
    """

    def __init__(
        self,
        folder: str,
        sources: Sources,
        schema: str | None = None,
        date_formats: Sequence[str] = (),
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        self.folder = str(folder).rstrip("/")
        self.sources = sources
        self.schema = schema
        self.date_formats = tuple(date_formats)
        self.rows_per_bucket = rows_per_bucket
        self.spark = next(iter(sources.values())).sparkSession
        self._tables: dict[str, Table] = {}
        stage = partial(staging.stage_complaints, date_formats=self.date_formats)
        self._steps = _STEPS | {
            "stage_complaints": _view(stage, RAW),
            "narrative_mart": _table(
                self.join_narratives, *RELATIONS["narrative_mart"].inputs
            ),
        }

    def build(
        self, *names: str, strict: bool = False, given: Sources | None = None
    ) -> None:
        """Rebuild the named relations and their dependencies, or all relations by default.

        Relations and steps in ``given`` are reused as is. For example, pass the stored fact table
        to refresh the narrative mart after a feature load without shuffling the complaints.

        Each table is replaced atomically after a row count check, so an interrupted build leaves
        no partial table and is safe to rerun. Unparseable dates are logged; with ``strict`` they
        fail the build before any write. Each built relation is registered as a temp view.
        """
        provided = {**self.sources, **(given or {})}
        build_order = _validate_dependencies(provided, names or RELATIONS)
        with overlapping(self.spark) as submit:
            if RAW in build_order:
                gate_future = submit(
                    date_gate, self.sources[RAW], strict, self.date_formats
                )
                if strict:
                    gate_future.result()
            _build_relations(
                provided,
                build_order,
                self._steps,
                partial(self._publish, self._catalog()),
            )

    def join_narratives(self, features: DataFrame, fact: DataFrame) -> DataFrame:
        """Build the narrative mart from the stored ``fact``, with a bucketed join if possible."""
        table = self.table(FACT)
        if not (layout_metadata := table.version().layout):
            bloom_filter = BloomFilter.of(features.select(key_hash("complaint_id")))
            candidates, _ = bloom_filter.split(fact, "complaint_id")
            return marts.narrative_mart(features, candidates)
        layout = SaltedBuckets(**layout_metadata)
        file_schema = fact.drop(table.partition_by).schema.add(SALT, "integer")
        with overlapping(self.spark) as submit:
            features_future = submit(layout.store_copies, features, "bucketed-features")
            complaints = layout.buckets.read(self.spark, table.location(), file_schema)
        projected = complaints.selectExpr(*marts.NARRATIVE_FACT_COLUMNS, SALT)
        return marts.select_narrative_mart_columns(
            layout.join(projected, features_future.result())
        )

    def read(self, name: str) -> DataFrame:
        """Read a source, view or published table by name."""
        if name in SOURCE_COLUMNS:
            return self.sources[name]
        relation = self._steps[name]
        if relation.kind == "view":
            return relation.build(*map(self.read, relation.inputs))
        return self.table(name).read()

    def register(self) -> None:
        """Register the sources, their views and all published tables for use in ``spark.sql``."""
        catalog = self._catalog()
        for name in (*self.sources, *RELATIONS):
            if name in RELATIONS and RELATIONS[name].kind == "table":
                available = self.table(name).exists()
                if available:
                    self._name_in(catalog, name)
            else:
                available = (
                    SOURCE_COLUMNS.keys() & resolve_dependencies([name])
                    <= self.sources.keys()
                )
            if available:
                self.read(name).createOrReplaceTempView(name)

    def table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.folder}/{name}", PARTITIONS.get(name)
            )
        return self._tables[name]

    def inventory(self, *names: str) -> DataFrame:
        """Return each published relation's row count and, for marts, the total complaint count."""
        default_rows, count_dfs = [], []
        for name in names or RELATIONS:
            df, kind = self.read(name), RELATIONS[name].kind
            has_complaint_count = "complaint_count" in df.columns
            default_rows.append((name, kind, 0, 0 if has_complaint_count else None))
            total_expr = (
                "complaint_count" if has_complaint_count else "CAST(NULL AS BIGINT)"
            )
            count_dfs.append(df.selectExpr(f"'{name}'", f"'{kind}'", "1L", total_expr))
        schema = (
            "relation_name string, kind string, row_count long, complaint_total long"
        )
        defaults_df = create_local_df(self.spark, default_rows, schema)
        return (
            union_all(
                [
                    defaults_df,
                    *(count_df.toDF(*defaults_df.columns) for count_df in count_dfs),
                ]
            )
            .groupBy("relation_name", "kind")
            .agg(
                *aliased_exprs(
                    row_count="sum(row_count)", complaint_total="sum(complaint_total)"
                )
            )
        )

    def _catalog(self) -> CatalogSchema | None:
        return (
            CatalogSchema(self.spark, self.schema, self.folder) if self.schema else None
        )

    def _name_in(self, catalog: CatalogSchema | None, name: str) -> None:
        if catalog:
            catalog.point_to(
                name,
                self.table(name),
                descriptions.TABLE_DESCRIPTIONS[name],
                descriptions.COLUMN_DESCRIPTIONS,
            )

    def _publish(
        self, catalog: CatalogSchema | None, name: str, rows: DataFrame
    ) -> DataFrame:
        if RELATIONS[name].kind == "table":
            (self._store_bucketed if name == FACT else self._store)(name, rows)
            self._name_in(catalog, name)
            rows = self.table(name).read()
        rows.createOrReplaceTempView(name)
        return rows

    def _store(self, name: str, rows: DataFrame) -> None:
        observed_df = rows.observe(
            observation := Observation(), *aliased_exprs(rows="count(*)")
        )
        self.table(name).replace(
            observed_df,
            lambda written: _require_rows(name, written, observation.get["rows"]),
        )

    def _store_bucketed(self, name: str, rows: DataFrame) -> None:
        row_count = rows.count()
        layout = SaltedBuckets.fit(
            rows, "complaint_id", row_count, self.rows_per_bucket
        )
        num_writers = min(
            row_count // _ROWS_PER_WRITER + layout.count, layout.buckets.MAX_COUNT
        )
        self.table(name).replace(
            layout.salted(rows),
            lambda written: _require_rows(name, written, row_count),
            bucketed=BucketedWrite(
                layout.buckets, num_writers, vars(layout), hidden=[SALT]
            ),
        )


def derive_relations(sources: Sources, names: Iterable[str]) -> dict[str, DataFrame]:
    """Build the named relations from the sources without publishing them (a dry run)."""
    return _build_relations(
        sources, _validate_dependencies(sources, names), _STEPS, lambda _, rows: rows
    )


def data_dictionary(spark: SparkSession, schema: str) -> DataFrame:
    """Return the type, description, row count and null count of every column in ``schema``."""
    table_stats = []
    tables = spark.sql(f"SHOW TABLES IN {identifier(schema)}")
    for table in tables.filter("NOT isTemporary").collect():
        df = spark.table(f"{identifier(schema)}.{identifier(table.tableName)}")
        column_structs = ", ".join(
            f"""named_struct(
                'table_name', {literal(table.tableName)}, 'column_name', {literal(field.name)},
                'data_type', {literal(field.dataType.simpleString())}, 'row_count', count(*),
                'null_count', count(*) - count({identifier(field.name)}),
                'description', {literal(field.metadata.get("comment", ""))})"""
            for field in df.schema
        )
        table_stats.append(df.agg(*aliased_exprs(columns=f"array({column_structs})")))
    return union_all(table_stats).selectExpr("inline(columns)")


def resolve_dependencies(names: Iterable[str], given: Container[str] = ()) -> list[str]:
    """Return ``names`` and their dependencies in topological order, stopping at ``given`` ones."""
    ordered: dict[str, None] = {}
    for name in names:
        if name not in _STEPS and name not in SOURCE_COLUMNS:
            raise MissingInputError(f"the warehouse has no relation named {name}")
        needs_build = name in _STEPS and name not in given
        dependencies = _STEPS[name].inputs + _STEPS[name].parents if needs_build else ()
        ordered |= dict.fromkeys([*resolve_dependencies(dependencies, given), name])
    return list(ordered)


def _validate_dependencies(sources: Sources, names: Iterable[str]) -> list[str]:
    build_order = resolve_dependencies(names, sources)
    for name in SOURCE_COLUMNS.keys() & build_order:
        if name not in sources:
            raise MissingInputError(f"the source table {name} was not given")
        require_columns(sources[name], SOURCE_COLUMNS[name], name)
    return build_order


def _require_rows(name: str, written: DataFrame, expected: int) -> None:
    if (actual := written.count()) != expected:
        raise GateFailed(
            f"{name} should have {expected} rows, but {actual} were written"
        )


def _build_relations(
    sources: Sources,
    build_order: Iterable[str],
    steps: Mapping[str, Relation],
    finalize: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build and ``finalize`` relations concurrently, each as soon as its inputs are ready."""

    def build(name: str) -> DataFrame:
        if name in sources:
            return sources[name]
        df = steps[name].build(
            *(futures[input_name].result() for input_name in steps[name].inputs)
        )
        return finalize(name, df) if name in RELATIONS else scratch_table(df, name)

    futures: dict[str, Future[DataFrame]] = {}
    with overlapping(next(iter(sources.values())).sparkSession) as submit:
        for name in build_order:
            futures[name] = submit(build, name)
    return {name: future.result() for name, future in futures.items()}
