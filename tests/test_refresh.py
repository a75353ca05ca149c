"""End-to-end tests for the refresh pipeline, its failure recovery and the CLI."""

import re
from datetime import date
from pathlib import Path

import duckdb
import pytest

from gravamen import cli
from gravamen.periods import CompleteMonths
from gravamen.plans import refresh
from gravamen.plans.refresh import Refresh, Workspace
from gravamen.queries import inputs_sql, narratives_sql, warehouse, warehouse_sql
from gravamen.sources.tables import read_table
from tests import brute_force
from tests.support import (
    make_archive_row,
    make_arrow_table,
    assert_same_rows,
    complaint,
    make_raw_rows,
    records,
    read_stored_rows,
    collect_sorted,
)

SCORED_COMPANIES_QUERY = f"""
SELECT company_key, company_name, complaint_count, risk_score, risk_tier,
    count(sentiment_label) AS narratives,
    count(*) FILTER (sentiment_label = 'Negative') AS negative_narratives,
    count(*) FILTER (urgency_flag = 1) AS urgent_narratives
FROM ({warehouse_sql.COMPANY_RISK_SCORE}) JOIN ({inputs_sql.KEYED}) USING (company_key)
LEFT JOIN ({narratives_sql.NARRATIVE_SENTIMENT}) USING (raw_row_id)
LEFT JOIN ({narratives_sql.NARRATIVE_URGENCY}) USING (raw_row_id)
GROUP BY ALL
"""


def test_interrupted_refresh_resumes_and_scores_all_companies(
    spark, data_dir, tmp_path, monkeypatch
):
    def crash(*_):
        raise RuntimeError("simulated crash")

    workspace = Workspace(spark, tmp_path)
    table_names = ("bulk_archives", "sentiment_lexicon", "stop_words")
    input_dfs = [read_table(spark, data_dir, name) for name in table_names]
    job = Refresh(workspace, *input_dfs, CompleteMonths(date(2026, 9, 15)))
    assert job.run(until="extract") == ["extract"]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="simulated"):
        patch.setattr(refresh, "load_features", crash)
        job.run()
    scored_df = warehouse.refresh_end_to_end(spark, data_dir, folder=tmp_path)
    assert job.run() == []

    stage_statuses = [
        (entry["stage"], entry["status"]) for entry in workspace.ledger.entries()
    ]
    assert stage_statuses.pop(3) == ("load_features", "failed")
    assert stage_statuses == [(stage, "finished") for stage in job.stages]
    assert job.run(until="extract", start_over=True) == ["extract"]

    archives = read_stored_rows(data_dir, "bulk_archives")
    exported = [
        record
        for archive in archives
        for record in brute_force.open_archive(archive)[1]
    ]
    duck = duckdb.connect()
    raw_rows = make_raw_rows(brute_force.population(exported))
    duck.register("raw_complaints", make_arrow_table("raw_complaints", raw_rows))
    duck.read_parquet(f"{data_dir}/sentiment_lexicon.parquet").create_view(
        "sentiment_lexicon"
    )
    assert_same_rows(records(scored_df), records(duck.sql(SCORED_COMPANIES_QUERY)))


def test_cli_runs_jobs_in_sequence(spark, small_dir, tmp_path):
    (tmp_path / "export").mkdir()
    zip_bytes = make_archive_row(1, [complaint("1"), complaint("2")])["zip_bytes"]
    (tmp_path / "export" / "a.zip").write_bytes(zip_bytes)
    export_args = ["--archives", str(tmp_path / "export"), "--run-date", "2026-09-15"]
    nlp_args = [
        f"--lexicon={small_dir}/sentiment_lexicon.parquet",
        f"--stop-words={small_dir}/stop_words.parquet",
    ]

    def run_cli(command, *args):
        return cli.main([command, "--workspace", str(tmp_path / "space"), *args])

    assert run_cli("extract", *export_args, "--strict") == 1
    assert run_cli("load") == 1
    assert run_cli("refresh", *export_args, *nlp_args, "--until", "load_features") == 0
    assert run_cli("load", "--expected-rows", "3") == 1
    assert run_cli("features", *nlp_args) == 1
    assert run_cli("load-features") == 0
    assert run_cli("build", "narrative_mart") == 0
    assert run_cli("verify", "test_sources_and_staging") == 0
    query = "SELECT count(*) AS a, (SELECT count(*) FROM narrative_mart) AS b FROM complaint_fact"
    assert run_cli("sql", query, "--output", str(tmp_path / "out")) == 0
    assert collect_sorted(spark.read.parquet(str(tmp_path / "out"))) == [(2, 0)]


def test_cli_lists_and_runs_documented_queries(spark, small_dir, capsys):
    assert cli.main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert query_names == re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)

    options = ["--data", small_dir, "--run-date", "2025-01-01"]
    assert cli.main(["query", "executive_overview", *options]) == 0
    assert "this_month_complaints" in capsys.readouterr().out
    assert cli.main(["query", "channel_dimension", *options]) == 1
