"""The derived case status that the database kept as a stored generated column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PENDING, OPEN, CLOSED = "Pending", "Open", "Closed"


def case_status(open_date: str | Column = "open_date", close_date: str | Column = "close_date") -> Column:
    """Pending without dates, Open with only an open date, Closed with both.

    A close date without an open date matches no branch and yields null, as the
    generated column did. A close date before the open date still counts as Closed.
    """
    o = F.col(open_date) if isinstance(open_date, str) else open_date
    c = F.col(close_date) if isinstance(close_date, str) else close_date
    return (
        F.when(o.isNull() & c.isNull(), F.lit(PENDING))
        .when(o.isNotNull() & c.isNull(), F.lit(OPEN))
        .when(o.isNotNull() & c.isNotNull(), F.lit(CLOSED))
    )
