"""Date rules as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import col_of

# The accepted date forms, tried in this order: each is (a pattern the whole
# text must fit, the Spark datetime format that reads it).
DATE_FORMS = [
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),  # 05-Oct-1999
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),        # 2018-09-15
]


def standardize_date(c: Column | str, forms: list[tuple[str, str]] | None = None) -> Column:
    """Parse a date written in one of ``forms``; a text that fits none of
    them, or names no real calendar day, gives null.  Each value is parsed on
    its own."""
    c = col_of(c)
    attempts = [F.when(c.rlike(pattern), F.try_to_date(c, fmt))
                for pattern, fmt in (forms or DATE_FORMS)]
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]
