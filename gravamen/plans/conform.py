"""Normalize the bulk export's dates per archive and store the conformed records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gravamen.functions.dates import DATE_FORMATS
from gravamen.functions.sql import aliased_exprs
from gravamen.operators.date_forms import (
    DateFormatsByName,
    convert_dates,
    detect_date_formats,
)
from gravamen.storage.table import Table

log = logging.getLogger(__name__)


class ConformedExport:
    """The full ``records`` with normalized dates, and a ``report`` of date formats per archive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = Table(spark, f"{folder}/records")
        self.report = Table(spark, f"{folder}/date_forms")

    def replace(
        self, records: DataFrame, formats: DateFormatsByName = DATE_FORMATS
    ) -> None:
        """Overwrite both tables. ``records`` is scanned twice, first only to detect date formats."""
        self.report.replace(detect_date_formats(records, "archive_id", formats))
        self.records.replace(
            convert_dates(records, self.report.read(), "archive_id", formats)
        )
        totals = aliased_exprs(
            n="count(*)", tied="count_if(forms_tied)", bad="sum(unreadable_dates)"
        )
        for row in self.report.read().groupBy("date_form").agg(*totals).collect():
            log.info("%s: %d archives, %d of them tied, with %d unreadable dates", *row)
