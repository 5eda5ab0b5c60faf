"""Broadcast rules for tables keyed by calendar periods.

Months only parse from a four-digit year and a month from 1 to 12, so a table
with one row per origination month, quarter or year has at most 9,999 x 12
rows whatever the size of the panel.  Such tables are safe to broadcast; every
``broadcast`` in the operators goes through :func:`broadcast_calendar` so the
size argument is stated once.  Tables keyed by sellers or loans are never
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound of distinct parsed months: years 1..9999 times 12 months.
MAX_CALENDAR_ROWS = 9999 * 12


def broadcast_calendar(df: DataFrame) -> DataFrame:
    """Mark a table keyed only by calendar periods (and small literals) for broadcast."""
    return F.broadcast(df)
