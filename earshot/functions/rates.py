"""Ratios rounded exactly, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def completion_rate(completions: Column | str, plays: Column | str) -> Column:
    """completions / plays rounded half away from zero to 3 places, as decimal(4,3).

    The result is ``floor((2000*c + n) / (2*n))`` thousandths. The quotient is
    either an exact integer (the half case, 201 of 400 gives 503) or at least
    ``1/(2n)`` away from one, far above double rounding error for any count
    below 10**12, so a value just below a half is never pushed up as it would be
    by rounding the float ratio. NULL when there are no plays.
    """
    c = _col(completions).cast("long")
    n = _col(plays).cast("long")
    thousandths = F.when(n > 0, F.floor((F.lit(2000) * c + n) / (F.lit(2) * n)))
    return (thousandths.cast("decimal(7,0)") / F.lit(1000)).cast("decimal(4,3)")
