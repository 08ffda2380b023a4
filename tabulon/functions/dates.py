"""Date and time parsing without time-zone conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.lists import as_col

DAY_FORMAT = "yyyy-MM-dd"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"


def try_date(c: str | Column, fmt: str = DAY_FORMAT) -> Column:
    """Date read strictly in ``fmt``; NULL when it does not parse."""
    return F.try_to_date(as_col(c), fmt)


def strict_date(c: str | Column, fmt: str = DAY_FORMAT) -> Column:
    """Date read strictly in ``fmt``; malformed input fails the query.

    With ANSI mode on, ``to_date`` raises on text that is not a valid date in
    the form, such as ``2001-2-3`` or ``2001-02-30``. NULL stays NULL.
    """
    col = as_col(c)
    parsed = F.try_to_date(col, fmt)
    return F.when(col.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"date does not match {fmt}: "), col)).cast("date")
    )


def date_or_error(c: str | Column, fmt: str = DAY_FORMAT) -> Column:
    """True for NULL and for text that is a date in ``fmt``; anything else fails the query."""
    col = as_col(c)
    error = F.raise_error(F.concat(F.lit(f"date does not match {fmt}: "), col)).cast("boolean")
    return F.when(col.isNull() | F.try_to_date(col, fmt).isNotNull(), F.lit(True)).otherwise(error)


def parses_as_timestamp(c: str | Column, fmt: str = SECOND_FORMAT) -> Column:
    """True when the text is a valid wall-clock time in ``fmt``."""
    return F.try_to_timestamp(as_col(c), F.lit(fmt)).isNotNull()


def try_timestamp_ntz(c: str | Column, fmt: str = SECOND_FORMAT) -> Column:
    """Timestamp without time zone read in ``fmt``; NULL when it does not parse.

    Validity is checked first, so the strict parser never sees bad input and
    no session time zone is involved in the value.
    """
    col = as_col(c)
    return F.when(parses_as_timestamp(col, fmt), F.to_timestamp_ntz(col, F.lit(fmt)))


def iso_timestamp_ntz(c: str | Column) -> Column:
    """Wall-clock time of an ISO date (midnight) or an ISO date and time.

    The parts may be separated by a space or a ``T``. Other text and
    impossible days give NULL.
    """
    col = as_col(c)
    return F.when(col.rlike(ISO_TIME), col.try_cast("timestamp_ntz"))
