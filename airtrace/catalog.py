"""The pollutant catalogue: codes, raw file names, orders and display labels.

Pollutants are always addressed by code, never by position, because three
different orders matter (storage, display and location priority).
"""

from __future__ import annotations

# Pollutant codes in storage order; snapshot columns and the overall score use it.
POLLUTANTS = ("co", "no2", "o3", "so2", "pm10", "pm25")

# Raw file name of each pollutant: the file a reading came from names its pollutant.
SOURCE_FILES = {
    "co.csv": "co",
    "no2.csv": "no2",
    "ozone.csv": "o3",
    "so2.csv": "so2",
    "pm25.csv": "pm25",
    "pm10.csv": "pm10",
}

# Order in which a pollutant's readings supply a county's location, first wins.
LOCATION_PRIORITY = ("no2", "co", "o3", "so2", "pm25", "pm10")

# Display order and labels of the county page and of the digest table.
COUNTY_PAGE_LABELS = (
    ("co", "Carbon Monoxide (in PPM)"),
    ("no2", "Nitrogen Dioxide (in PPB)"),
    ("so2", "Sulphur Dioxide (in PPB)"),
    ("o3", "Ozone (in PPM)"),
    ("pm25", "Particulate Matter 2.5 (in mg/m3)"),
    ("pm10", "Particulate Matter 10 (in mg/m3)"),
)

# Metrics a leaderboard can rank by: the overall score or one pollutant.
METRICS = ("overall",) + POLLUTANTS


def check_pollutant(pollutant: str) -> str:
    """Return ``pollutant`` if it is a known code, else raise ``ValueError``.

    Request-time names are never pasted into SQL; an unknown name is an error.
    """
    if not isinstance(pollutant, str) or pollutant not in POLLUTANTS:
        raise ValueError(f"unknown pollutant {pollutant!r}; expected one of {POLLUTANTS}")
    return pollutant


def check_metric(metric: str) -> str:
    """Return ``metric`` if it is ``overall`` or a pollutant code, else raise."""
    if not isinstance(metric, str) or metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return metric
