"""Leaderboard snapshot analytics on Spark.

The package turns a game server's daily ranking pages into a clean snapshot
table (one row per character and day) and derives day-over-day models from it:
class distributions by level band, experience gains, class gain rankings,
level-up forecasts, class traces and band transitions, plus data-quality,
monitoring, streaming and approximate variants.  Every function takes and
returns DataFrames; nothing runs until an action is called.
"""

from boardwatch.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
