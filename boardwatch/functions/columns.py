"""Column expressions for bands, keys, gains and forecasts.

They are plain ``Column`` builders over built-in functions, so they compile into
whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardwatch.config import DEFAULT_SETTINGS, Settings, entry_label


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_class(class_name: Column | str = "class_name", sub_class_name: Column | str = "sub_class_name") -> Column:
    """The sub-class when there is one, the family when it is ''; NULL stays NULL."""
    sub = _col(sub_class_name)
    return F.when(sub == "", _col(class_name)).otherwise(sub)


def band(level: Column | str = "character_level", settings: Settings = DEFAULT_SETTINGS, otherwise: Column | None = None) -> Column:
    """Name of the level band holding ``level``; ``otherwise`` (NULL) below all bands."""
    lvl = _col(level)
    expr = None
    for name, bound in settings.bands:  # highest bound first
        cond = lvl >= bound
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(otherwise if otherwise is not None else F.lit(None).cast("string"))


def band_or_level(level: Column | str = "character_level", settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Band name, or the level written as text when below every band."""
    lvl = _col(level)
    return band(lvl, settings, otherwise=lvl.cast("string"))


def length_or_zero(array: Column | str) -> Column:
    """Number of elements, 0 for a NULL array.

    ``size(NULL)`` is NULL under ANSI mode but -1 without it, so the NULL case
    is handled explicitly rather than with coalesce.
    """
    a = _col(array)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def date_text(date: Column | str = "date") -> Column:
    return F.date_format(_col(date), "yyyy-MM-dd")


def dash_key(*parts: Column | str) -> Column:
    """Parts joined with '-'; NULL when any part is NULL (unlike concat_ws)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("-"))
        cols.append(_col(p))
    return F.concat(*cols)


def band_entry_exact(prev_level: Column | str, level: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Entry label for an exact one-level step onto a band's lower bound."""
    prev, cur = _col(prev_level), _col(level)
    expr = None
    for name, bound in settings.bands:
        if bound == settings.lowest_band_level:
            continue  # entering the lowest band has no label
        cond = (prev == bound - 1) & (cur == bound)
        expr = F.when(cond, F.lit(entry_label(name))) if expr is None else expr.when(cond, F.lit(entry_label(name)))
    return expr.otherwise(F.lit(settings.stay_label))


def band_entry_crossing(prev_level: Column | str, level: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Entry label for crossing a band's lower bound; the highest crossed bound wins."""
    prev, cur = _col(prev_level), _col(level)
    expr = None
    for name, bound in settings.bands:
        if bound == settings.lowest_band_level:
            continue
        cond = (prev < bound) & (cur >= bound)
        expr = F.when(cond, F.lit(entry_label(name))) if expr is None else expr.when(cond, F.lit(entry_label(name)))
    return expr.otherwise(F.lit(settings.stay_label))


def round_half_away(numerator: Column, denominator: Column) -> Column:
    """Long numerator / long denominator rounded half away from zero, exactly.

    floor((2|n| + |d|) / 2|d|) in integer arithmetic avoids the double rounding
    a floating-point ratio would bring near .5 with values of 1e15.
    """
    n, d = F.abs(numerator), F.abs(denominator)
    a, b = 2 * n + d, 2 * d
    q = ((a - F.pmod(a, b)) / b).cast("long")
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative, -q).otherwise(q)


def round_half_away_double(value: Column) -> Column:
    """A double rounded half away from zero to a whole number (Spark's HALF_UP)."""
    return F.round(value, 0)


def forecast_text(remaining: Column | str, pace: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Days to level up: idle label, done label, or the rounded ratio as 'N.0'."""
    rem, p = _col(remaining), _col(pace)
    return (
        F.when(p == 0, F.lit(settings.idle_label))
        .when(p >= rem, F.lit(settings.done_label))
        .otherwise(F.concat(round_half_away(rem, p).cast("string"), F.lit(".0")))
    )


def forecast_text_double(remaining: Column | str, pace: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """As :func:`forecast_text` for a fractional pace such as a mean gain."""
    rem, p = _col(remaining), _col(pace)
    days = round_half_away_double(rem / p).cast("long")
    return (
        F.when(p == 0, F.lit(settings.idle_label))
        .when(p >= rem, F.lit(settings.done_label))
        .otherwise(F.concat(days.cast("string"), F.lit(".0")))
    )
