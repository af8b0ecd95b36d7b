"""Sizes of the pieces that the corpus operators hand to one task."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes for ``df`` to have no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pieces(df: DataFrame, text_col: str = "text", text_bytes: int = 8 << 20) -> int:
    """Number of pieces of about ``text_bytes`` each that the texts of ``df`` make, from their measured length."""
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, ceil(total / text_bytes))


def broadcast_counted(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of a few numbers a row, broadcast when its counted rows are few enough."""
    return F.broadcast(df) if df.count() <= most_rows else df
