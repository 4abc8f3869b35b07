"""Column profiling and key checks for detecting data loss in a copied table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, when

from topicloom.errors import InvalidTableError
from topicloom.operators.scaling import create_local_dataframe, spread

_DIGEST_LENGTH = 64


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact counts of rows, nulls, empty strings and distinct values for each column."""
    value, count = col("value"), col("count")
    # Shuffle long values as their SHA-256 digest. Unhashed values are shorter than a digest, so
    # they cannot collide with one.
    value_key = when(octet_length(value) < _DIGEST_LENGTH, value).otherwise(
        sha2(value, 256)
    )
    column_stats = (
        spread(df)
        .select([col(name).cast("string") for name in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", value_key.alias("value"))
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(value == "", count)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
        )
    )
    columns = create_local_dataframe(df.sparkSession, column_name=df.columns)
    return columns.join(column_stats, "column_name", "left").fillna(0)


def require_unique(df: DataFrame, table_name: str, key_cols: tuple[str, ...]) -> None:
    """Raise ``InvalidTableError`` with an example duplicate if ``key_cols`` is not a unique key."""
    duplicate = (
        df.groupBy(*key_cols).count().filter(col("count") > 1).select(*key_cols).first()
    )
    if duplicate is not None:
        raise InvalidTableError(
            f"table {table_name} repeats the key {duplicate.asDict()}"
        )
