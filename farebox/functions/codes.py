"""Integer codes that arrive as text.

Landed files carry vendor, rate code, location and trip type codes as strings. Two rules turn
them into integers:

* strict: the text must be an integer (``'1'``); anything else fails the job, NULL stays NULL.
* lenient: a whole number, also written with a fractional zero (``'1.0'``, ``'5.0'``), gives that
  integer; anything else (``'x'``, ``''``, ``'n/a'``, ``'2.5'``) gives NULL.

Both are built-in expressions, so they run inside generated code with no Python per row, and
both behave the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough for every bigint and for fractions long enough to tell 2.5 from 2.
_PARSE_DECIMAL = T.DecimalType(38, 18)
_WHOLE_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{1,2}.*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Whole-valued text (also ``'1.0'``) to bigint; anything else to NULL."""
    number = _col(c).try_cast(_PARSE_DECIMAL)
    return F.when(number == F.floor(number), number.try_cast(T.LongType()))


def strict_int(c: Column | str) -> Column:
    """Integer text to bigint; a non-NULL value that is not an integer raises an error."""
    c = _col(c)
    parsed = c.try_cast(T.LongType())
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("not an integer: '"), c.cast("string"), F.lit("'")))
    )


def strict_cast(c: Column | str, to: T.DataType) -> Column:
    """Cast that fails the job on a value that does not fit, instead of giving NULL."""
    c = _col(c)
    if isinstance(to, T.LongType):
        return strict_int(c)
    parsed = c.try_cast(to)
    fits = parsed.isNotNull()
    if isinstance(to, T.DecimalType):  # a cast would round surplus digits
        fits = F.coalesce(parsed == c.try_cast(_PARSE_DECIMAL), F.lit(False))
    elif isinstance(to, (T.TimestampType, T.TimestampNTZType)):  # a cast would complete a bare year
        fits = fits & c.cast("string").rlike(_WHOLE_DATE)
    return F.when(c.isNull() | fits, parsed).otherwise(
        F.raise_error(
            F.concat(F.lit(f"value does not fit {to.simpleString()}: '"), c.cast("string"), F.lit("'"))
        )
    )
