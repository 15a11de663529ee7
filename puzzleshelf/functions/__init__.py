"""Column expressions. All of them are evaluated inside the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape text as a SQL string literal, for statements that do not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
