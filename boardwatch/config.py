"""Settings shared by the models.

Defaults: the four named level bands, the five adventurer families whose
members switch sub-class, the gain threshold of the hunting ranking and the
labels written into results.  Downstream dashboards match on these labels, so
they are kept exactly as stated here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Named level bands as (name, lowest level), highest band first.  A level at or
# above a band's lower bound and below the next band's bound belongs to it.
LEVEL_BANDS: tuple[tuple[str, int], ...] = (
    ("Tallahart", 290),
    ("Carcion", 285),
    ("Arteria", 280),
    ("Dowonkyung", 275),
)

# Class families of the adventurers (warrior, thief, archer, mage, pirate).
ADVENTURER_FAMILIES: tuple[str, ...] = ("전사", "도적", "궁수", "마법사", "해적")

# Minimum one-day gain, inclusive, for the class gain ranking.
MIN_GAIN: int = 500_000_000_000

# Labels of the level-up forecast.
IDLE_LABEL = "we need you T^T"
DONE_LABEL = "Congratulation!"

# Label of a day pair that entered no new band.
STAY_LABEL = "stay here"


def entry_label(band: str) -> str:
    """Label of a day pair that stepped into ``band``."""
    return f"go {band}!"


@dataclass(frozen=True)
class Settings:
    """Parameters of the models."""

    bands: tuple[tuple[str, int], ...] = LEVEL_BANDS
    families: tuple[str, ...] = ADVENTURER_FAMILIES
    min_gain: int = MIN_GAIN
    idle_label: str = IDLE_LABEL
    done_label: str = DONE_LABEL
    stay_label: str = STAY_LABEL
    # Level that has no curve row because it cannot be finished.
    top_level: int = 300
    # Largest level curve accepted for broadcasting; a real curve has tens of rows.
    max_curve_rows: int = 10_000
    band_names: tuple[str, ...] = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "band_names", tuple(name for name, _ in self.bands))

    @property
    def lowest_band_level(self) -> int:
        return min(bound for _, bound in self.bands)


DEFAULT_SETTINGS = Settings()
