"""Change columns over earlier rows of a series.

One kernel serves every series: with ``prev = lag(x, n)`` over an ordered
window, ``<x>_diff_<n> = x - prev`` and ``<x>_pct_<n> = diff / prev``.  Lags count
rows, not calendar days, so a missed capture stretches the span.  A missing
earlier row, a NULL operand or a zero divisor gives NULL; a negative divisor
keeps its sign.  All lags of one window spec are evaluated by a single Window
operator after a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_LAGS = (1, 5, 21)


def diff_col(x: Column, window: WindowSpec, n: int, dtype: str) -> Column:
    return (x - F.lag(x, n).over(window)).cast(dtype)


def pct_col(x: Column, window: WindowSpec, n: int) -> Column:
    prev = F.lag(x, n).over(window)
    return F.try_divide((x - prev).cast("double"), prev.cast("double"))


def change_columns(
    window: WindowSpec,
    measures: Sequence[tuple[str, str, str]],
    lags: Iterable[int] = DEFAULT_LAGS,
    pct: bool = True,
    blank_when: Column | None = None,
) -> dict[str, Column]:
    """Change columns for ``measures`` given as ``(source column, prefix, decimal type)``.

    Returns ``{<prefix>_diff_<n>: ..., <prefix>_pct_<n>: ...}`` in that order per
    measure.  Rows matching ``blank_when`` get NULL changes.
    """
    lags = tuple(lags)
    out: dict[str, Column] = {}
    for source, prefix, dtype in measures:
        x = F.col(source)
        for n in lags:
            out[f"{prefix}_diff_{n}"] = diff_col(x, window, n, dtype)
        if pct:
            for n in lags:
                out[f"{prefix}_pct_{n}"] = pct_col(x, window, n)
    if blank_when is not None:
        out = {k: F.when(~blank_when, v) for k, v in out.items()}
    return out


def with_changes(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[tuple[str, str, str]],
    lags: Iterable[int] = DEFAULT_LAGS,
    pct: bool = True,
    blank_when: Column | None = None,
) -> DataFrame:
    """Add change columns over ``Window.partitionBy(partition_by).orderBy(order_by)``."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(change_columns(window, measures, lags, pct, blank_when))
