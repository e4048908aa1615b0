"""Day pairs: each snapshot row with the same character's row of the day before.

A ``lag`` over (world_name, character_name) ordered by date brings the previous
row of the character; the pair is kept only when that row is exactly the
previous calendar day, so a missing day is never bridged.  This needs a single
shuffle on the character key (a self-join would shuffle the table twice), and
each window partition holds one character's history, which stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_COLUMNS = [
    "date",
    "world_name",
    "character_name",
    "class",
    "prev_class",
    "prev_level",
    "character_level",
    "prev_exp",
    "character_exp",
    "level_up_amount",
]


def with_previous_day(snapshot: DataFrame, columns: list[str]) -> DataFrame:
    """Snapshot rows with ``prev_<c>`` for each column from the previous calendar day.

    Rows without a row on the previous day keep NULL ``prev_date``.
    """
    w = Window.partitionBy("world_name", "character_name").orderBy("date")
    lagged = snapshot.select(
        "*",
        F.lag("date").over(w).alias("__prev_date"),
        *[F.lag(c).over(w).alias(f"__prev_{c}") for c in columns],
    )
    adjacent = F.coalesce(F.col("__prev_date") == F.date_sub(F.col("date"), 1), F.lit(False))
    return lagged.select(
        *snapshot.columns,
        F.when(adjacent, F.col("__prev_date")).alias("prev_date"),
        *[F.when(adjacent, F.col(f"__prev_{c}")).alias(f"prev_{c}") for c in columns],
    )


#: What a pair holds of the day before.
PREVIOUS = ["class", "character_level", "character_exp"]


def day_pairs(snapshot: DataFrame) -> DataFrame:
    """One row per character present on D and on D-1 (see module doc)."""
    return pair_rows(with_previous_day(snapshot.select("date", "world_name", "character_name", *PREVIOUS), PREVIOUS))


def pair_rows(rows: DataFrame) -> DataFrame:
    """Day pairs from snapshot rows that carry ``PREVIOUS`` of the day before."""
    return rows.where(F.col("prev_date").isNotNull()).select(
        "date",
        "world_name",
        "character_name",
        "class",
        "prev_class",
        F.col("prev_character_level").alias("prev_level"),
        "character_level",
        F.col("prev_character_exp").alias("prev_exp"),
        "character_exp",
        (F.col("character_level") - F.col("prev_character_level")).alias("level_up_amount"),
    )
