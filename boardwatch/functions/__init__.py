"""Column expressions shared by the models; all are Spark built-ins."""

from boardwatch.functions.columns import (
    band,
    band_or_level,
    band_entry_exact,
    band_entry_crossing,
    dash_key,
    date_text,
    effective_class,
    forecast_text,
    length_or_zero,
    round_half_away,
)
