"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast import COMBOS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_label(date: str | Column) -> Column:
    """Date to its season label 'YYYY-yy'; a season starts on 1 October."""
    d = col(date)
    start = F.year(d) - F.when(F.month(d) >= 10, 0).otherwise(1)
    return F.format_string("%d-%02d", start, (start + 1) % 100)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; NULL stays NULL. Applied once, at the feed boundary."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def truncate_int(c: str | Column) -> Column:
    """Double to int, truncated toward zero, NaN and NULL to NULL."""
    return nan_to_null(c).cast("int")


def flag(cond: Column) -> Column:
    """A 0/1 int flag that is 0, never NULL, when ``cond`` is NULL."""
    return F.when(cond, 1).otherwise(0)


def is_home(team_id: str | Column, home_team_id: str | Column) -> Column:
    return flag(col(team_id) == col(home_team_id))


def opponent(home_flag: str | Column, home_team_id: str | Column, away_team_id: str | Column) -> Column:
    """The away team for the home side, the home team otherwise."""
    return F.when(col(home_flag) == 1, col(away_team_id)).otherwise(col(home_team_id))


def stat_value(stat: str | Column, zero_missing: bool) -> Column:
    """Value of a stat or combo from the columns pts, reb, ast, fg3m.

    With ``zero_missing`` a missing part counts as 0 (observed totals);
    otherwise any missing part makes the sum NULL (predicted totals).
    ``stat`` is a literal name or a string column.
    """
    def part(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)) if zero_missing else F.col(name)

    if isinstance(stat, str):
        if stat in COMBOS:
            cols = [part(p) for p in COMBOS[stat]]
            total = cols[0]
            for c in cols[1:]:
                total = total + c
            return total
        return part(stat)
    expr = None
    for name in ("pts", "reb", "ast", "fg3m", *COMBOS):
        branch = stat_value(name, zero_missing)
        expr = F.when(stat == name, branch) if expr is None else expr.when(stat == name, branch)
    return expr


def changed_columns(columns: Sequence[str], old: str, new: str, tolerance: float = 0.0) -> Column:
    """Names of the ``columns`` in which two aliased rows differ, in alphabetical
    order. Two NULLs are equal, NULL differs from any value, and numbers may differ
    by a share of ``tolerance``."""
    def name(c: str) -> Column:
        a, b = F.col(f"{old}.{c}"), F.col(f"{new}.{c}")
        close = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)) if tolerance else F.lit(False)
        return F.when(~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False))), F.lit(c))

    return F.array_compact(F.array(*[name(c) for c in sorted(columns)]))


# Abramowitz and Stegun (1964), formula 26.2.17: coefficients of the
# polynomial approximation of the standard normal upper tail.
_AS_P = 0.2316419
_AS_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_cdf(z: str | Column) -> Column:
    """Standard normal distribution function Phi(z), absolute error below 7.5e-8."""
    x = col(z)
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * ax)
    poly = F.lit(0.0)
    for b in reversed(_AS_B):
        poly = (poly + F.lit(b)) * t
    density = F.exp(-(ax * ax) / 2.0) / F.lit(2.5066282746310002)
    upper = density * poly
    return F.when(x.isNull(), None).when(x >= 0, F.lit(1.0) - upper).otherwise(upper)
