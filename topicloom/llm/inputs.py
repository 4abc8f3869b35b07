"""Read the tables in a corpus directory, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.operators.scaling import spread


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table of documents or pages, partitioned for expensive per-row processing."""
    return repartition_if_small(read_table(spark, corpus_dir, table_name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table across all cores. Return other tables unchanged."""
    return spread(df) if len(df.inputFiles()) == 1 else df


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality and not flagged as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )
