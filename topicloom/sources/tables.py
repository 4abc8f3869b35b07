"""Table schemas and primary keys, and a Parquet source for reading the tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from topicloom.errors import InvalidTableError


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and primary key.

    A ``derived`` table is never an input: it is empty until a job writes it. ``ranged_by`` is the
    integer expression used for range partitioning. It must be constant for a given key, and rows
    that are updated together should have nearby values, because an upsert rewrites only the
    affected ranges.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    derived: bool = False
    partitioned_by: str | None = None
    ranged_by: str = "0"

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def require_columns(self, actual_columns: list[str]) -> None:
        """Raise ``InvalidTableError`` if any declared column is missing from ``actual_columns``."""
        missing = [column for column in self.columns if column not in actual_columns]
        if missing:
            raise InvalidTableError(
                f"table {self.name} lacks the column(s) {', '.join(missing)}"
            )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to the declared types."""
        self.require_columns(rows.columns)
        fields = (column.split() for column in self.schema.split(","))
        return rows.selectExpr(
            [f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in fields]
        )

    def adopt(self, rows: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
        """Rename external columns, convert timestamps to UTC and apply :meth:`conform`."""
        rows = rows.withColumnsRenamed(dict(column_names))
        # A plain cast to TIMESTAMP_NTZ would use the session time zone instead of UTC.
        utc_sql = (
            "timestampadd(MICROSECOND, unix_micros(`{}`), TIMESTAMP_NTZ '1970-01-01')"
        )
        ts_columns = [name for name, dtype in rows.dtypes if dtype == "timestamp"]
        return self.conform(
            rows.withColumns({c: expr(utc_sql.format(c)) for c in ts_columns})
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_exprs = [f"NULL AS `{name}`" for name in self.columns]
        return self.conform(spark.range(0).limit(0).selectExpr(null_exprs))


_POST_CONTENT = (
    "title string, body string, clean_text string, author_masked string,"
    " created_at timestamp_ntz, post_url string, image_url string, is_ad boolean"
)

# Input tables from the crawler and users. Rows may arrive late or more than once; rows with the
# same key are exact duplicates.
CRAWL_RUNS = TableSpec(
    "crawl_runs",
    "run_id bigint, started_at timestamp_ntz, num_posts int, subs string, max_pages_per_sub int",
    key=("run_id",),
)
LISTING_PAGES = TableSpec(
    "listing_pages",
    "fetch_seq bigint, run_id bigint, board string, page_no int, fetched_at timestamp_ntz,"
    " status int, html string",
    key=("fetch_seq",),
)
POST_UPDATES = TableSpec(
    "post_updates",
    f"update_seq bigint, seen_at timestamp_ntz, post_id string, board string, {_POST_CONTENT}",
    key=("update_seq",),
)
QUESTIONS = TableSpec(
    "questions",
    "query_id bigint, asked_at timestamp_ntz, text string",
    key=("query_id",),
)
STOP_WORDS = TableSpec("stop_words", "word string", key=("word",))
DOCUMENTS = TableSpec("documents", "doc_id bigint, text string", key=("doc_id",))
BENCHMARK = TableSpec("benchmark", "item_id bigint, text string", key=("item_id",))

# Tables maintained by the jobs.
POSTS = TableSpec(
    "posts",
    f"id bigint, post_id string, board string, {_POST_CONTENT}, cluster_id int",
    key=("post_id",),
    ranged_by="id",
)
POST_EMBEDDINGS = TableSpec(
    "post_embeddings",
    "post_row_id bigint, method string, dim int, vector_json string, model_version string,"
    " created_at timestamp_ntz",
    key=("post_row_id", "model_version"),
    ranged_by="post_row_id",
)
MODEL_TERMS = TableSpec(
    "model_terms",
    "model_version string, term string, idf double, loadings array<double>",
    key=("model_version", "term"),
)
CLUSTER_LABELS = TableSpec(
    "cluster_labels",
    "post_row_id bigint, model_version string, k int, cluster_id int",
    key=("post_row_id", "model_version", "k"),
)
CLUSTER_TOPICS = TableSpec(
    "cluster_topics",
    "model_version string, k int, cluster_id int, top_terms string, created_at timestamp_ntz",
    key=("model_version", "k", "cluster_id"),
)


class TableSource(Protocol):
    """Interface for reading tables with their declared schemas."""

    spark: SparkSession

    def read(self, table: TableSpec) -> DataFrame: ...


class InputSource(TableSource, Protocol):
    """A source of external tables, whose stored columns may differ from the declared schema."""

    def stored_columns(self, table: TableSpec) -> list[str]: ...


@dataclass(frozen=True)
class ParquetSource:
    """A source of tables stored as ``NAME.parquet`` in one directory or at per-table paths.

    Spark reads missing columns as nulls, so ``strict`` validates that all columns exist first.
    ``column_names`` maps column names in the files to their declared names.
    """

    spark: SparkSession
    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    strict: bool = False
    column_names: Mapping[str, str] = field(default_factory=dict)

    def location(self, table: TableSpec) -> str:
        if table.name in self.paths:
            return self.paths[table.name]
        if self.folder is None:
            raise InvalidTableError(f"no location is given for table {table.name}")
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: TableSpec) -> DataFrame:
        if self.column_names:
            return table.adopt(self._as_stored(table), self.column_names)
        if self.strict:
            table.require_columns(self.stored_columns(table))
        return self.spark.read.schema(table.schema).parquet(self.location(table))

    def stored_columns(self, table: TableSpec) -> list[str]:
        return [
            self.column_names.get(name, name) for name in self._as_stored(table).columns
        ]

    def _as_stored(self, table: TableSpec) -> DataFrame:
        try:
            return self.spark.read.parquet(self.location(table))
        except AnalysisException as error:
            raise InvalidTableError(
                f"table {table.name} cannot be read: {error}"
            ) from error
