"""Column expressions: each takes columns or column names and returns a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote an identifier read from a file, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
