"""Arithmetic on sparse vectors represented as feature-to-value maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    map_values,
    map_zip_with,
    sqrt,
    try_divide,
    zeroifnull,
)

from puzzleshelf.functions import ColumnLike


def norm(vector: ColumnLike) -> Column:
    return sqrt(
        aggregate(map_values(vector), lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )


def cosine_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the cosine similarity, or null if either vector is null or empty."""
    products = map_zip_with(
        left, right, lambda _, x, y: zeroifnull(x.cast("double") * y)
    )
    dot = aggregate(map_values(products), lit(0.0), lambda acc, x: acc + x)
    return try_divide(dot, norm(left) * norm(right))
