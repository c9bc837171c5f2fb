"""Column-level functions: every one returns a Spark ``Column``.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation and never leave the JVM.  They behave the same
with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A number as the sources type it: optional sign, digits, optional fraction.
# Exponents, 'NaN' and 'Infinity' are not numbers here.  '\z' is the very end
# of the text; '$' would also match before a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_present(*cols: ColumnOrName) -> Column:
    """The first of ``cols`` that is not null, in the order given.

    An empty string is a value, so ``''`` wins over a later column.
    """
    return F.coalesce(*[_col(c) for c in cols])


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces (U+0020 only); tabs stay."""
    return F.trim(_col(c))


def display_name(*parts: ColumnOrName, sep: str = " ") -> Column:
    """Join the non-null name parts with ``sep`` and strip outer spaces.

    Missing parts are skipped, and all parts missing gives ``''``.
    """
    return strip_spaces(F.concat_ws(sep, *[_col(p) for p in parts]))


def to_number(c: ColumnOrName) -> Column:
    """Read text as a finite decimal number (a double), or null.

    Outer spaces are removed first.  Anything that is not an optionally
    signed decimal with an optional fraction (``''``, ``'n/a'``, ``'-'``,
    ``'NaN'``, ``'abc'``, ``'1e5'``) is null, so one bad cell can never fail
    a job or poison a total.  The input must be text; numeric columns are
    already numbers and need only :func:`truncate`.
    """
    text = F.trim(_col(c))
    value = text.try_cast("double")
    # A text of at most 300 characters cannot overflow a double, so the
    # infinity check is only needed (and only evaluated) for longer texts.
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.when(F.length(text) <= 300, value).when(F.abs(value) < F.lit(float("inf")), value),
    )


def goal_value(c: ColumnOrName = "G") -> Column:
    """Goals as a number: :func:`to_number` of the goals text."""
    return to_number(c)


_RANGES = {"int": 2**31, "integer": 2**31, "bigint": 2**63, "long": 2**63}


def truncate(c: ColumnOrName, dtype: str = "bigint") -> Column:
    """Truncate a number toward zero into the integral type ``dtype``.

    A value outside the range of ``dtype`` raises an error, with or without
    ANSI mode, rather than wrapping around or saturating.
    """
    value = _col(c)
    bound = float(_RANGES[dtype])
    in_range = (value > -bound - 1) & (value < bound)
    return F.when(value.isNull() | in_range, value.cast(dtype)).otherwise(
        F.raise_error(F.concat(F.lit(f"value out of {dtype} range: "), value.cast("string")))
    ).cast(dtype)


def whole_total(c: ColumnOrName, dtype: str = "bigint") -> Column:
    """Truncate a sum of decimal numbers toward zero.

    Sums of doubles fall short by tiny amounts (ten times 0.1 gives
    0.9999999999999999); rounding at the ninth decimal first takes those
    away.  A missing sum is 0.
    """
    return truncate(F.round(F.coalesce(_col(c), F.lit(0.0)), 9), dtype)


def to_integer(c: ColumnOrName, dtype: str = "int") -> Column:
    """Read goals text with :func:`to_number`, then :func:`truncate` it."""
    return truncate(to_number(c), dtype)


def array_to_text(c: ColumnOrName, sep: str = ", ") -> Column:
    """Join array elements with ``sep``, skipping null elements.

    An empty or null array gives ``''``, never null.
    """
    return F.coalesce(F.concat_ws(sep, _col(c)), F.lit(""))
