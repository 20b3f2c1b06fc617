"""Scalar column functions used by the reports and the search.

All of them are compositions of built-in functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def format_month(date) -> Column:
    """Calendar month of a date as 'yyyy-MM' (zero-padded month)."""
    return F.date_format(_col(date), "yyyy-MM")


def days_between(end, start) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def month_index(date) -> Column:
    """Months since year 0, so that differences give calendar-month distances."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d)


def line_amount(qty, price) -> Column:
    """Exact integer times decimal product (decimal(21,2) for int x decimal(10,2))."""
    return _col(qty) * _col(price)


def percentage(part, whole) -> Column:
    """100 * part / whole as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def normalize_question(text) -> Column:
    """Lower-case a question the way the search form does; white space is kept."""
    return F.lower(_col(text))


def format_answer_html(text) -> Column:
    """Turn a reply into the page's HTML fragment.

    Every line feed becomes '<br>', then every bullet followed by a space
    gets a '<br>' in front. Nothing is escaped or trimmed.
    """
    return F.replace(F.replace(_col(text), F.lit("\n"), F.lit("<br>")), F.lit("• "), F.lit("<br>• "))


def trim_space(c) -> Column:
    """Trim all white space (spaces, tabs, line ends) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def collapse_space(c) -> Column:
    """Collapse runs of white space to one space and trim both ends."""
    return trim_space(F.regexp_replace(_col(c), r"\s+", " "))
