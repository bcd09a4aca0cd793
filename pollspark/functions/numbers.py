"""Numbers as delivered: lenient text parsing, sample weights, weighted means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable number: optional sign, digits with an optional '.' fraction (or
# '.' and digits), optional exponent. Anything else is missing: '12,5',
# '1 050', 'n.d.', 'NaN', 'inf' and the empty string all give NULL.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Sample size assumed when a scenario's size is missing or unreadable.
DEFAULT_SAMPLE_SIZE = 1000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text) -> Column:
    """Text to double after trimming blanks; unreadable text becomes NULL.

    ``try_cast`` alone would accept forms such as '1d' or 'NaN', so the text
    is checked against :data:`DECIMAL_PATTERN` first. Values too large for a
    double are NULL as well.
    """
    trimmed = F.trim(_col(text))
    value = trimmed.try_cast("double")
    finite = (value != F.lit(float("inf"))) & (value != F.lit(float("-inf")))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)


def sample_weight(size, default: float = DEFAULT_SAMPLE_SIZE, floor: float = 1.0) -> Column:
    """sqrt(max(size, floor)), a missing size counting as ``default``."""
    filled = F.coalesce(_col(size).cast("double"), F.lit(float(default)))
    return F.sqrt(F.greatest(filled, F.lit(float(floor))))


def weighted_mean(value="score", weight="poids") -> Column:
    """Aggregate: sum(value * weight) / sum(weight), NULL if any value is NULL.

    A missing score makes the whole mean missing instead of silently keeping
    its weight in the denominator.
    """
    v, w = _col(value), _col(weight)
    complete = F.count(v) == F.count(F.lit(1))
    return F.when(complete, F.sum(v * w) / F.sum(w))
