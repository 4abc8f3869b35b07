"""Vectorized UDFs that operate on Arrow batches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType


def arrow_batch_udf(
    return_type: DataType | str,
) -> Callable[[Callable], Callable[..., Column]]:
    """Return a decorator that wraps a pure function as an Arrow UDF evaluating each row once.

    The optimizer assumes UDFs are cheap and inlines them into every filter and field access that
    uses their result. Marking the UDF nondeterministic prevents this repeated evaluation.
    """
    return lambda func: arrow_udf(func, return_type).asNondeterministic()
