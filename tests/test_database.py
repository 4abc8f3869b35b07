"""Test the JDBC source's read options, using a fake Spark session instead of a database."""

import pytest

from tests.checks import assert_same_rows
from topicloom.errors import InvalidTableError
from topicloom.sources.database import DatabaseTables
from topicloom.sources.tables import CLUSTER_TOPICS, POSTS

# The URL and password are dummy test values.
URL = "jdbc:mysql://db.example/forum"
OPTIONS = {"password": "made-up"}


class FakeSparkSession:
    """Fake SparkSession and DataFrameReader that serves one table and records each load's options."""

    def __init__(self, rows):
        self.rows, self.loads, self.read = rows, [], self

    def format(self, name):
        assert name == "jdbc"
        return self

    def options(self, **options):
        self.shared = options
        return self

    def load(self, **options):
        self.loads.append(self.shared | options)
        if "query" not in options:
            return self.rows
        select_clause, _ = options["query"].split(" FROM ")
        return self.rows.sparkSession.sql(
            select_clause + " FROM {rows}", rows=self.rows
        )


def test_growing_table_uses_partitioned_read_with_name_mappings(store):
    posts_df = store.read(POSTS)
    fake_spark = FakeSparkSession(
        posts_df.withColumnRenamed("board", "forum").withColumn("extra", posts_df.id)
    )
    tables = DatabaseTables(
        fake_spark, URL, OPTIONS, {"posts": "threads"}, {"forum": "board"}, 4
    )
    assert_same_rows(tables.read(POSTS), posts_df)

    ids = [row.id for row in posts_df.collect()]
    expected = {
        "dbtable": "threads",
        "partitionColumn": "id",
        "numPartitions": 4,
        "url": URL,
    }
    expected |= {
        "lowerBound": min(ids),
        "upperBound": max(ids),
        "preferTimestampNTZ": "true",
    }
    assert fake_spark.loads[-1].items() >= (expected | OPTIONS).items()
    assert "made-up" not in repr(tables)


def test_small_and_empty_tables_use_unpartitioned_read(store):
    for table, row_count in ((CLUSTER_TOPICS, 3), (POSTS, 0)):
        fake_spark = FakeSparkSession(store.read(table).limit(row_count))
        assert DatabaseTables(fake_spark, URL).read(table).count() == row_count
        assert "partitionColumn" not in fake_spark.loads[-1]


def test_missing_column_error_includes_column_name(store):
    fake_spark = FakeSparkSession(store.read(CLUSTER_TOPICS).drop("top_terms"))
    with pytest.raises(InvalidTableError, match="top_terms"):
        DatabaseTables(fake_spark, URL).read(CLUSTER_TOPICS)
