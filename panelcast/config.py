"""Default settings of the forecasting study: keys, cutoff, horizons, lags and seeds."""

from __future__ import annotations

# Series keys and time column of the weekly panel.
KEYS: tuple[str, ...] = ("store_nbr", "family")
TIME = "date"
TARGET = "sales_weekly"

# Train/test cutoff: training weeks lie strictly before it.
CUTOFF = "2017-05-01"
# Forecast horizons in weeks.
HORIZONS: tuple[int, ...] = (1, 3, 6, 12)
# Row lags of weekly sales, the promotion lag and the trailing windows.
LAGS: tuple[int, ...] = (1, 2, 4, 9, 12, 40, 52)
PROMO_LAG = 1
ROLLING_WINDOWS: tuple[int, ...] = (4, 12)
# Season length in weeks.
SEASON = 52
SEED = 42

# Families flagged as the high-volume tier (a fixed set, not derived from volume).
VOLUME_TIER_FAMILIES: tuple[str, ...] = ("PANTRY STAPLES", "FRESH PRODUCE")
# Store formats that get a one-hot flag.
STORE_TYPES: tuple[str, ...] = ("A", "B", "C", "D", "E")
