"""Column helpers that keep array logic in the JVM, evaluated once and in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

# NON_WHITESPACE_PATTERN matches words delimited by ASCII whitespace. WORD_PATTERN also treats ASCII
# punctuation and control characters as delimiters. Characters are listed individually because Java
# uses a lookup table for those, but tests ranges one by one.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
NON_WHITESPACE_PATTERN = r"[^ \t\n\x0B\f\r]+"
WORD_PATTERN = "[^{}]+".format("".join(rf"\x{code:02X}" for code in SEPARATORS))


class AliasedRows:
    """An input DataFrame with its columns aliased to avoid collisions with operator columns."""

    def __init__(self, rows: DataFrame):
        self._names = {f"carried_{i}": name for i, name in enumerate(rows.columns)}
        self.rows = rows.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        return col(self._neutral(name))

    def exposing(self, *names: str) -> DataFrame:
        """Return operator input with the given columns also under their original names."""
        return self.rows.withColumns({name: self[name] for name in names})

    def update(self, rows: DataFrame, **columns: Column) -> DataFrame:
        """Overwrite input columns, identified by their original names."""
        return rows.withColumns(
            {self._neutral(name): value for name, value in columns.items()}
        )

    def text(self, name: str = "text") -> Column:
        """Return a string column with nulls replaced by ''."""
        return coalesce(self[name], lit(""))

    def restore(self, rows: DataFrame, *names: str, **results: Column) -> DataFrame:
        """Restore the original column names and append results, replacing same-named columns."""
        results = {name: col(name) for name in names} | results
        input_cols = [
            col(alias).alias(original)
            for alias, original in self._names.items()
            if original.lower() not in results
        ]
        return rows.select(
            *input_cols, *(column.alias(name) for name, column in results.items())
        )

    def _neutral(self, name: str) -> str:
        matches = [
            alias for alias, original in self._names.items() if original.lower() == name
        ]
        if not matches:
            raise ValueError(f"the input has no column {name}")
        return min(matches, key=lambda alias: self._names[alias] != name)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without the optimiser inlining them into later filters or lambdas."""
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: Column | str) -> Column:
    """Return all non-overlapping matches of a pattern, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine``.

    Appending to an accumulator would copy it for every element, so this makes log n passes
    instead, doubling the stride each time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    last_level = log2(greatest(size(values), lit(1))).cast("int")
    return aggregate(sequence(lit(0), last_level), values, scan_step)


def match_spans(
    text: Column, pattern: Column | str, length: Callable[[Column], Column] = F.length
) -> Column:
    """Return a pattern's matches as ``(start, end, value)``, zero-based with ``end`` exclusive.

    Offsets are the cumulative ``length`` of the matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, lit(pattern)), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            let(
                strides,
                lambda strides: prefix_scan(strides, lambda left, right: left + right),
            ),
            matches,
            lambda end, match: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    return let(
        find_matches(text, pattern),
        lambda matches: when(size(matches) > 0, build_spans(matches)).otherwise(
            array()
        ),
    )
