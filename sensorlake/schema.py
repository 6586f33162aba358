"""Column names, vendor mappings and report constants shared by every job.

Field names inside the library are snake case because dots in column names
break unquoted Spark references; the vendors' own spellings are restored only
when a job writes CSV for people or tools that expect them.
"""

from __future__ import annotations

# Time zone in which reports, local dates and room-monitor wall clocks are read.
LOCAL_TZ = "America/New_York"

# Device id of the outdoor reference sensor.  Device lists leave out every id
# that starts with it; comparisons with the outdoor series use it exactly.
OUTDOOR_DEVICE = "88439"

# The sixteen numeric fields of a time-series server point, in the server's
# default select-list order, as (snake-case name, name on the server).
SERVER_FIELDS = [
    ("aqi", "aqi"),
    ("tvoc", "TVOC"),
    ("dust_0_3", "dust.0.3"),
    ("dust_0_5", "dust.0.5"),
    ("dust_1_0", "dust.1.0"),
    ("dust_2_5", "dust.2.5"),
    ("dust_5", "dust.5"),
    ("dust_10", "dust.10"),
    ("pm_1_0", "pm.1.0"),
    ("pm_2_5", "pm.2.5"),
    ("pm_10", "pm.10"),
    ("temp_c", "tempC"),
    ("rh", "rh"),
    ("t_dew_c", "tDewC"),
    ("v_bat", "vBat"),
    ("boot", "boot"),
]
FIELDS = [snake for snake, _ in SERVER_FIELDS]
SNAKE_TO_SERVER = dict(SERVER_FIELDS)
SERVER_TO_SNAKE = {server: snake for snake, server in SERVER_FIELDS}

# Value columns of a stored device history.
HISTORY_VALUES = [
    "aqi", "pm_1_0", "pm_2_5", "pm_10", "temp_f", "rh", "t_dew_c",
    "tvoc", "v_bat", "co2", "voc", "pressure",
]
HISTORY_COLUMNS = ["device", "time"] + HISTORY_VALUES

# Particle counts and the boot counter only the multi-device exports carry.
MCCI_EXTRA_VALUES = ["dust_0_3", "dust_0_5", "dust_1_0", "dust_2_5", "dust_5", "dust_10", "boot"]
READING_VALUES = HISTORY_VALUES + MCCI_EXTRA_VALUES
READING_COLUMNS = ["device", "time"] + READING_VALUES

# Header renames per export folder (vendor).  Names not listed fall back to
# lower case with dots replaced by underscores.  For the multi-device export,
# tempC becomes temp_f because its values are converted to Fahrenheit.
VENDOR_RENAMES = {
    "awair": {
        "timestamp(America/New_York)": "time",
        "score": "aqi",
        "temp(°F)": "temp_f",
        "humid": "rh",
        "pm25": "pm_2_5",
        "pm10": "pm_10",
    },
    "purpleair": {
        "time_stamp": "time",
        "temperature": "temp_f",
        "humidity": "rh",
        "pm2.5_alt": "pm_2_5",
    },
    "mcci": {
        "tempC": "temp_f",
        "pm.2.5": "pm_2_5",
        "pm.10": "pm_10",
        "pm.1.0": "pm_1_0",
        "TVOC": "tvoc",
        "tDewC": "t_dew_c",
        "vBat": "v_bat",
    },
}

# Header column holding the time text, per folder.
VENDOR_TIME_COLUMN = {
    "mcci": "time",
    "purpleair": "time_stamp",
    "awair": "timestamp(America/New_York)",
}

# PM2.5 bands (µg/m³): upper bound of the band, category, printed range, colour.
# The first band whose bound holds wins; the last band has no bound.
PM25_BANDS = [
    (12.0, "Good", "0–12", "green"),
    (35.4, "Moderate", "12.1–35.4", "yellow"),
    (55.4, "Unhealthy for Sensitive Groups", "35.5–55.4", "orange"),
    (150.4, "Unhealthy", "55.5–150.4", "red"),
    (250.4, "Very Unhealthy", "150.5–250.4", "purple"),
    (None, "Hazardous", "250.5+", "maroon"),
]

# Metrics a report may be asked to show.
MENU_METRICS = ["pm_2_5", "temp_f", "rh", "aqi", "heat_index"]
