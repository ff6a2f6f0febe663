"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time is valid only in exactly this layout; the cast then checks the calendar.
TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

MONEY = "decimal(20,2)"
MONEY_SUM = "decimal(38,2)"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c) -> Column:
    """Text 'YYYY-MM-DD HH:MM:SS' naming a real time -> TIMESTAMP_NTZ, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def days_between(end, start) -> Column:
    """Fractional days from start to end; zone-free because both are TIMESTAMP_NTZ."""
    seconds = (col_of(end) - col_of(start)).cast("decimal(24,6)").cast("double")
    return seconds / F.lit(86400.0)


def clip(c, lo: float | None = None, hi: float | None = None) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    c = col_of(c)
    out = c
    if lo is not None and hi is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)
    elif lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(c)
    elif hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(c)
    return out.cast("double")


def finite(c) -> Column:
    """NaN and +/-infinity become NULL."""
    c = col_of(c).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def no_nan(c) -> Column:
    c = col_of(c).cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def mode_or_unknown(c, unknown: str = "Unknown") -> Column:
    """Most frequent non-null value, smallest on a tie, 'Unknown' when there is none."""
    return F.coalesce(F.mode(col_of(c), True), F.lit(unknown))


def money(c) -> Column:
    return col_of(c).cast(MONEY)


def money_total(c) -> Column:
    """Sum of money exact to the cent, 0 when nothing to add, as double."""
    return F.coalesce(F.sum(money(c)), F.lit(0).cast(MONEY_SUM)).cast("double")


def flag_mean(c) -> Column:
    """Mean of a boolean as 1/0."""
    return F.avg(col_of(c).cast("double"))


def rounded(c, decimals: int) -> Column:
    return F.round(col_of(c), decimals) + F.lit(0.0)


def month_text(c) -> Column:
    return F.date_format(col_of(c), "yyyy-MM")


def first_by_order(cols: list[str], labels: list[str]) -> Column:
    """Label of the smallest of several columns; ties go to the earlier label."""
    low = F.least(*[F.col(c) for c in cols])
    expr = None
    for c, label in zip(cols, labels):
        cond = F.col(c) == low
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def health_band(score, bands, top: str) -> Column:
    """Right-closed bands: (.., 25] At-Risk, (25, 50] Watch, (50, 75] Healthy, above Strong."""
    score = col_of(score)
    expr = None
    for upper, label in bands:
        cond = score <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(top)))
