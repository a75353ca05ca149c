"""Read the narrative job's word lists from Parquet tables or CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gravamen.errors import GateFailed
from gravamen.functions.sql import sql_literals
from gravamen.operators.frames import select_required
from gravamen.schemas import SENTIMENT_LEXICON, STOP_WORDS
from gravamen.sources.csv_files import scan_csv

TOKEN_KINDS = ("valence", "degree", "negator")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop word list with a ``word`` column."""
    return _read(spark, path, STOP_WORDS)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a sentiment lexicon with ``token``, ``kind`` and ``weight`` columns.

    Raises ``GateFailed`` for invalid entries or duplicate tokens, since a duplicate would be
    counted twice in every narrative.
    """
    lexicon = _read(spark, path, SENTIMENT_LEXICON).withColumn(
        "token", F.lower("token")
    )
    is_valid = f"kind IN ({sql_literals(TOKEN_KINDS)}) AND weight IS NOT NULL"
    (invalid_count,) = lexicon.selectExpr(
        f"count(*) - count(DISTINCT IF({is_valid}, token, NULL))"
    ).first()
    if invalid_count:
        raise GateFailed(
            f"{invalid_count} entries of {path} are repeated or incomplete"
        )
    return lexicon


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if str(path).endswith(".csv"):
        # Words such as "null" and "nan" are valid entries, not null markers.
        df = scan_csv(spark, path, schema.names, null_cells=())
    else:
        df = select_required(spark.read.parquet(str(path)), schema.names, path)
    return df.select(*(F.col(field.name).try_cast(field.dataType) for field in schema))
