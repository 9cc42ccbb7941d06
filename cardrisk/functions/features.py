"""Per-row feature expressions shared by feature building and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# Age bands, right-closed: (lower, upper] -> label; 0 itself falls in the first band.
AGE_BANDS = [
    (0, 18, "<18"),
    (18, 25, "18-25"),
    (25, 35, "26-35"),
    (35, 45, "36-45"),
    (45, 55, "46-55"),
    (55, 65, "56-65"),
    (65, 200, "65+"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_years(dob: Column | str, ts: Column | str) -> Column:
    """Age at the event: whole days from birth to the event date / 365.25, at least 0; null if either is null."""
    years = F.datediff(F.to_date(_col(ts)), _col(dob)) / F.lit(DAYS_PER_YEAR)
    # greatest() skips nulls, so a missing input is passed through explicitly.
    return F.when(years.isNotNull(), F.greatest(years, F.lit(0.0)))


def whole_age_years(dob: Column | str, ts: Column | str) -> Column:
    """Completed years: floor(days / 365.25), may be negative for bad birth dates."""
    return F.floor(F.datediff(F.to_date(_col(ts)), _col(dob)) / F.lit(DAYS_PER_YEAR))


def age_group(age: Column | str) -> Column:
    """Right-closed age band label, null outside [0, 200] or for null ages."""
    a = _col(age)
    expr = F.when(a == 0, F.lit(AGE_BANDS[0][2]))
    for low, high, label in AGE_BANDS:
        expr = expr.when((a > low) & (a <= high), F.lit(label))
    return expr


def amount_log(amt: Column | str) -> Column:
    """ln(1 + amt); null for amounts at or below -1."""
    return F.log1p(_col(amt))


def weekend_flag(dayofweek_monday0: Column | str) -> Column:
    """1 for Saturday and Sunday in the Monday = 0 convention, else 0."""
    d = _col(dayofweek_monday0)
    return F.when(d.isNull(), F.lit(None).cast("int")).otherwise((d >= 5).cast("int"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """'first last', null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))
