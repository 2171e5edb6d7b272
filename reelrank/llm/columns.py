"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, xxhash64


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_by_hash(df: DataFrame, n: int, *keys: Column | str) -> DataFrame:
    """Return a deterministic sample of at most ``n`` rows, based on the hash of ``keys``."""
    n_rows = df.count()
    if n_rows <= n:
        return df
    key_hash = shiftrightunsigned(xxhash64(*keys), 11)
    # Pre-filter so that each partition does not send its own top ``n`` rows to the final limit.
    return (
        df.filter(key_hash < 2.0**53 * (1.1 * n + 100) / n_rows)
        .orderBy(key_hash)
        .limit(n)
    )
