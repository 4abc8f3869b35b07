"""Dense vectors as ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    rint,
    rtrim,
    size,
    sqrt,
    substring_index,
    try_divide,
    zip_with,
)

# Added to a norm before dividing by it, so that a zero vector stays zero.
NORM_EPSILON = 1e-12

# Scores are compared to this many decimal places, so that summation order cannot break a tie.
TIE_DECIMALS = 9


def parse_vector(text: Column) -> Column:
    """Parse a non-empty JSON array of finite numbers. Return null for any other input."""
    return get(parse_valid_vector(text), 0)


def parse_valid_vector(text: Column, dim: int | None = None) -> Column:
    """Return ``[vector]`` if the text is a valid vector (of size ``dim``, if given), else ``[]``.

    Exploding the result parses each text once. Filtering on the parsed column would reparse it for
    every predicate that the optimiser pushes down.
    """
    # Spark's JSON reader ignores trailing content after the first array, so check that separately.
    first_array = concat(substring_index(text, "]", 1), lit("]"))
    is_well_formed = (rtrim(text, lit(" \t\r\n")) == first_array) & ~text.contains(
        "null"
    )

    def is_valid(vector: Column) -> Column:
        # NaN sorts above infinity, so it fails the upper bound too.
        finite = (array_min(vector) > float("-inf")) & (
            array_max(vector) < float("inf")
        )
        return (
            is_well_formed
            & finite
            & (size(vector) > 0 if dim is None else size(vector) == dim)
        )

    return F.filter(array(from_json(text, "array<double>")), is_valid)


def zeros(dim: int) -> Column:
    """Return a zero vector of size ``dim``."""
    return array_repeat(lit(0.0), dim)


def is_zero(vector: Column | str) -> Column:
    """Return whether every element is zero."""
    return (array_min(vector) == 0) & (array_max(vector) == 0)


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return norm(zip_with(left, right, lambda x, y: x - y))


def cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is all zeros."""
    return try_divide(dot(left, right), norm(left) * norm(right))


def l2_normalize(vector: Column | str, guard: float = NORM_EPSILON) -> Column:
    """Scale a vector to unit length. ``guard`` is added to the norm so zero vectors stay zero."""
    # Repeat the norm in an array to avoid recomputing it for every element.
    norms = array_repeat(norm(vector) + guard, size(vector))
    return zip_with(vector, norms, lambda x, l2_norm: x / l2_norm)


def vector_sum(column: str, dim: int) -> Column:
    """Sum vectors element-wise across rows, with partial aggregation before the shuffle."""
    return expr(f"array({', '.join(f'sum({column}[{i}])' for i in range(dim))})")


def score_sort_key(score: str) -> Column:
    """Return a sort key that compares scores rounded to ``TIE_DECIMALS`` decimal places."""
    return rint(col(score) * 10.0**TIE_DECIMALS)
