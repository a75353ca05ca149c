"""Test the narrative feature job on a snapshot against the reference SQL."""

import duckdb
import pytest

from gravamen.errors import GateFailed
from gravamen.plans.narrative_features import (
    FEATURES_EXPORT,
    SUMMARY_EXPORT,
    build_narrative_features,
)
from gravamen.queries import narratives, narratives_sql
from gravamen.schemas import FEATURE_FIELDS
from gravamen.sources.csv_files import read_native_csv
from gravamen.sources.tables import read_table
from gravamen.sources.word_lists import read_lexicon, read_stop_words
from tests import awkward_rows, brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    complaint,
    csv_text,
    make_raw_rows,
    records,
    make_snapshot_file_row,
    read_stored_rows,
    collect_sorted,
    write_table,
)


def write_input_tables(target_dir, small_dir, *texts):
    for name in ("sentiment_lexicon", "stop_words"):
        write_table(
            target_dir / f"{name}.parquet", name, read_stored_rows(small_dir, name)
        )
    name = "complaints_raw_1.csv"
    files = [
        make_snapshot_file_row(i, name, "2026-01-01", text)
        for i, text in enumerate(texts)
    ]
    write_table(target_dir / "snapshot_files.parquet", "snapshot_files", files)


def test_builds_features_for_every_usable_narrative(spark, small_dir, tmp_path):
    texts = [
        csv_text(read_stored_rows(small_dir, "raw_complaints")),
        csv_text(awkward_rows.RAW),
    ]
    write_input_tables(tmp_path, small_dir, *texts)
    rows = records(narratives.build_narrative_features(spark, tmp_path, {0: "First"}))
    assert list(rows[0]) == list(FEATURE_FIELDS)

    topic_columns = ("topic_id", "topic_name", "topic_keywords")
    topics = sorted({tuple(map(row.pop, topic_columns)) for row in rows})
    assert [topic_id for topic_id, _, _ in topics] == list(range(6))
    for topic_id, name, keywords in topics:
        assert len(set(keywords.split(", "))) == 8 and name == (
            keywords if topic_id else "First"
        )

    raw_rows = make_raw_rows(
        row for text in texts for row in brute_force.parse_csv(text)[1]
    )
    conn = duckdb.connect()
    conn.register("raw_complaints", make_arrow_table("raw_complaints", raw_rows))
    conn.read_parquet(str(tmp_path / "sentiment_lexicon.parquet")).create_view(
        "sentiment_lexicon"
    )
    expected = records(
        conn.sql(
            f"""SELECT * EXCLUDE (cleaned_narrative) FROM ({narratives_sql.CLEAN_NARRATIVES})
            JOIN ({narratives_sql.NARRATIVE_SENTIMENT}) USING (raw_row_id)
            JOIN ({narratives_sql.NARRATIVE_URGENCY}) USING (raw_row_id)"""
        )
    )
    for row in expected:
        record = raw_rows[row.pop("raw_row_id") - 1]
        received_at = brute_force.received_at(record)
        row |= {name: record[name] for name in ("company", "product", "state")}
        row["date_received"] = received_at and received_at.date()
        row["month_start_date"] = received_at and received_at.date().replace(day=1)
    assert_same_rows(rows, expected)


def test_model_converges_and_rerun_overwrites_exports(spark, small_dir, tmp_path):
    write_input_tables(
        tmp_path, small_dir, csv_text(read_stored_rows(small_dir, "raw_complaints"))
    )
    names = ("snapshot_files", "sentiment_lexicon", "stop_words")
    tables = [read_table(spark, tmp_path, name) for name in names]
    output_dir = tmp_path / "out"
    model = build_narrative_features(*tables, output_dir).model
    assert model.stop_reason == "converged" and model.share_reached >= 0.95
    report = build_narrative_features(*tables, output_dir, {0: "Renamed"}, model=model)
    features, summary = (
        read_native_csv(spark, output_dir / name)
        for name in (FEATURES_EXPORT, SUMMARY_EXPORT)
    )
    assert features.columns == list(FEATURE_FIELDS)
    assert collect_sorted(features, "topic_name") == collect_sorted(
        report.features, "topic_name"
    )
    assert summary.count() == 6 and ("Renamed",) in collect_sorted(
        summary, "topic_name"
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["complaint_what_happened\nlong enough to be a usable narrative\n"],
        [csv_text([complaint("1", complaint_what_happened="too short")])],
    ],
    ids=["no snapshot", "missing columns", "no usable narrative"],
)
def test_returns_no_rows_without_usable_input(spark, small_dir, tmp_path, texts):
    write_input_tables(tmp_path, small_dir, *texts)
    features = narratives.build_narrative_features(spark, tmp_path)
    assert features.columns == list(FEATURE_FIELDS) and features.count() == 0


def test_word_lists_are_read_from_csv_and_validated(spark, tmp_path):
    (tmp_path / "stop.csv").write_text("word\nnull\nthe\n")
    (tmp_path / "good.csv").write_text("token,kind,weight\nGood,valence,1.5\n")
    (tmp_path / "bad.csv").write_text(
        "token,kind,weight\na,valence,1\nA,degree,1\nb,other,1\n"
    )
    assert collect_sorted(read_stop_words(spark, tmp_path / "stop.csv")) == [
        ("null",),
        ("the",),
    ]
    assert collect_sorted(read_lexicon(spark, tmp_path / "good.csv")) == [
        ("good", "valence", 1.5)
    ]
    with pytest.raises(GateFailed, match="2 entries"):
        read_lexicon(spark, tmp_path / "bad.csv")
