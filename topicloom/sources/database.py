"""JDBC source for migrating tables from an existing SQL database to Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from topicloom.sources.tables import POST_EMBEDDINGS, POSTS, TableSpec

# Numeric partition column for parallel JDBC reads of each table that grows over time.
PARTITION_COLUMNS = {POSTS.name: "id", POST_EMBEDDINGS.name: "post_row_id"}


@dataclass(frozen=True)
class DatabaseTables:
    """JDBC table reader. The database's JDBC driver must be on Spark's classpath.

    ``options`` holds extra JDBC options, such as ``user`` and ``password``. ``table_names`` maps
    our table names to the database's, and ``column_names`` maps its column names to ours.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, table: TableSpec) -> DataFrame:
        return table.conform(self._load(table, **self._ranges(table)))

    def stored_columns(self, table: TableSpec) -> list[str]:
        return self._load(table).columns

    def _name(self, table: TableSpec) -> str:
        return self.table_names.get(table.name, table.name)

    def _load(self, table: TableSpec, **partition_options) -> DataFrame:
        df = self._reader().load(dbtable=self._name(table), **partition_options)
        return df.withColumnsRenamed(dict(self.column_names))

    def _ranges(self, table: TableSpec) -> dict:
        """Return JDBC partition options. Out-of-bounds rows go to the first or last partition."""
        column = PARTITION_COLUMNS.get(table.name)
        if column is None:
            return {}
        bounds_query = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {self._name(table)}"
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }

    def _reader(self) -> DataFrameReader:
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return self.spark.read.format("jdbc").options(**(defaults | dict(self.options)))
