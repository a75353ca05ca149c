"""Deterministic hash keys that can be assigned without a lookup table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_MEMBER = "UNKNOWN"


def dimension_key(name: Column | str) -> Column:
    """Return the MD5 of the lowercased name as a surrogate key, or null if the name is null."""
    return _key(name)


def composite_dimension_key(parent: Column | str, child: Column | str) -> Column:
    """Return a parent-child surrogate key. The child is optional; a null parent gives null."""
    return _key(parent, F.coalesce(child, F.lit("")))


def coalesce_unknown(name: Column | str) -> Column:
    """Replace a null name with the unknown dimension member."""
    return F.coalesce(name, F.lit(UNKNOWN_MEMBER))


def sample_key(id_col: str, seed: int) -> Column:
    """Hash an ID and seed into a deterministic, uniform sampling key of 32 hex digits."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _key(required_col: Column | str, *extra_cols: Column) -> Column:
    # The explicit null check lets Spark test whether a key is null without computing the hash.
    return F.when(
        F.isnotnull(required_col),
        F.md5(F.lower(F.concat_ws("|", required_col, *extra_cols))),
    )
