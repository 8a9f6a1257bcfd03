"""Column expressions that turn captured cell text into typed values.

All parsing is built from Spark's built-in expressions, so it stays inside
whole-stage code generation and never throws on a bad cell under ANSI mode:
anything that is not a clean number becomes NULL (and can be listed by the
quarantine job).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as accepted in captured cells: optional sign, digits,
# optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# White space characters trimmed from cells: ASCII white space, the no-break
# space and the other Unicode space separators pages put around numbers.
SPACE_CHARS = (
    " \t\n\r\x0b\x0c\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

MONEY = "decimal(18,2)"
PRICE = "decimal(18,4)"
UNITS = "decimal(18,4)"
FX_RATE = "decimal(18,6)"
RATE = "decimal(9,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Trim white space, no-break spaces included, from both ends."""
    return F.btrim(_col(c), F.lit(SPACE_CHARS))


def clean_number_text(c: Column | str, strip: str = "$,", all_space: bool = False) -> Column:
    """Remove every character of ``strip`` and the surrounding (or all) white space.

    Empty results become NULL.
    """
    text = _col(c)
    if strip:
        text = F.translate(text, strip, "")
    text = F.translate(text, SPACE_CHARS, "") if all_space else trim_space(text)
    return F.nullif(text, F.lit(""))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (sign, digits, optional fraction)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str, dtype: str, strip: str = "$,", all_space: bool = False) -> Column:
    """Parse captured number text into ``dtype``; blank or malformed text gives NULL.

    ``-$1,234.50`` gives ``-1234.50``; ``--`` and ``(12)`` give NULL.
    """
    text = clean_number_text(c, strip, all_space)
    return F.when(is_decimal_text(text), text.try_cast(dtype))


def parse_money(c: Column | str, all_space: bool = False) -> Column:
    """Money cell (``$125,000.00``) to DECIMAL(18,2)."""
    return parse_decimal(c, MONEY, "$,", all_space)


def parse_percent(c: Column | str) -> Column:
    """Percentage cell (``5.75%``) to DECIMAL(9,4), kept in percentage points."""
    return parse_decimal(c, RATE, "%,", all_space=True)


def parse_whole_number(c: Column | str, all_space: bool = False) -> Column:
    """Count cell (``1,118``) to INT; anything else gives NULL.

    White space inside the number is an error unless ``all_space`` removes it.
    """
    text = clean_number_text(c, ",", all_space)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def bad_number_cell(c: Column | str, strip: str = "$,") -> Column:
    """True when a present cell cannot be parsed as a number.

    NULL and blank cells are not bad.
    """
    text = clean_number_text(c, strip)
    return text.isNotNull() & ~is_decimal_text(text)


def snapshot_date(name: Column | str) -> Column:
    """The snapshot date a capture key carries in its first ten characters.

    Names that do not start with a valid ``yyyy-MM-dd`` date give NULL.
    """
    head = F.substring(_col(name), 1, 10)
    # The shape check makes the cheap cast exact: impossible dates still give NULL.
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), head.try_cast("date"))


def key_name(object_key: Column | str) -> Column:
    """The part of an object key after its last ``/``."""
    return F.substring_index(_col(object_key), "/", -1)


def key_prefix(object_key: Column | str) -> Column:
    """The folder part of an object key, before its first ``/``."""
    return F.substring_index(_col(object_key), "/", 1)


def date_upper_bound_name(as_of) -> str:
    """Smallest capture-key text that sorts after every key dated ``as_of``.

    Filtering ``file_name < bound`` is equivalent to ``file_date <= as_of`` for
    dated keys and lets Parquet skip row groups by their string statistics.
    """
    import datetime as _dt

    d = _dt.date.fromisoformat(str(as_of)) + _dt.timedelta(days=1)
    return d.isoformat()
