"""Display labels and number texts used by the dashboard charts and tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def association_label(predictor: Column | str, target: Column | str) -> Column:
    """Chart label of an association, such as 'DAIRY → MILK'."""
    p = F.col(predictor) if isinstance(predictor, str) else predictor
    t = F.col(target) if isinstance(target, str) else target
    return F.concat(p, F.lit(" → "), t)


def household_label(hshd: Column | str) -> Column:
    """Chart label of a household, such as 'HH 42'."""
    c = F.col(hshd) if isinstance(hshd, str) else hshd
    return F.concat(F.lit("HH "), c.cast("string"))


def fixed_places(value: Column | str, places: int) -> Column:
    """A number as text with exactly ``places`` decimals (coefficients 3, probabilities 2)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.format_string(f"%.{places}f", c)
