"""Export CSV files to fixed paths for reporting tools, with a manifest built by reading them back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from gravamen.functions.sql import identifier, literal, aliased_exprs
from gravamen.operators.frames import union_all
from gravamen.operators.marts import topic_summary
from gravamen.plans.overlap import overlapping
from gravamen.sources.csv_files import ExportSet, read_native_csv, scan_csv
from gravamen.storage.scratch import checkpoint

MARTS = (
    "company_risk",
    "product_risk",
    "issue_risk",
    "geography_risk",
    "monthly_trend",
    "company_risk_score",
    "narrative_mart",
)
REQUIRED_RELATIONS = (*MARTS, "stage_narrative_features")
MANIFEST = "manifest"


def export_dashboard(relations: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Overwrite the exports of the seven marts and the topic summary, and return their manifest.

    All exports are written before any is swapped in, so a failed write leaves the previous set
    intact. If a job is interrupted mid-swap, the next run completes the pending swaps first.
    """
    tables = {name: relations[name] for name in MARTS}
    tables["topic_summary"] = topic_summary(relations["stage_narrative_features"])
    spark = tables["topic_summary"].sparkSession
    exports = ExportSet(spark, folder)
    exports.finish_swaps()
    with overlapping(spark) as submit:
        write_futures = {
            name: submit(exports.export(name).prepare, df)
            for name, df in tables.items()
        }
    exports.swap_in({name: future.result() for name, future in write_futures.items()})
    with overlapping(spark) as submit:
        entry_futures = [
            submit(_manifest_entry, folder, *table) for table in tables.items()
        ]
    manifest = checkpoint(union_all(future.result() for future in entry_futures))
    exports.export(MANIFEST).replace(manifest.coalesce(1))
    return manifest


def _manifest_entry(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Compute statistics from the exported files; ``rows`` is only used to find string columns."""
    spark = rows.sparkSession
    path = f"{folder}/{name}"
    header = read_native_csv(spark, path).columns
    string_columns = [
        identifier(column) for column, dtype in rows.dtypes if dtype == "string"
    ]
    return scan_csv(spark, path, header, null_cells=()).agg(
        *aliased_exprs(
            export_name=literal(name),
            header=literal(",".join(header)),
            record_count="count(*)",
            empty_cells=" + ".join(
                f"count_if({identifier(column)} IS NULL)" for column in header
            ),
            text_length=" + ".join(
                ["0L", *(f"coalesce(sum(length({c})), 0)" for c in string_columns)]
            ),
        )
    )
