"""Constants shared by all energy jobs: the epoch and hour ranges, site time zones and meter codes."""

from datetime import date

# Training and scoring count hours from the same epoch, so weekdays are encoded consistently.
EPOCH = date(2016, 1, 1)
TRAINING_HOURS = range(0, 8784)
SCORING_HOURS = range(8784, 17544)

# Local time offsets from GMT, in hours, for sites 0 to 15.
SITE_OFFSETS = dict(
    enumerate([-5, 0, -7, -5, -8, 0, -5, -5, -5, -6, -7, -5, 0, -6, -5, -5])
)

ELECTRICITY = 0
CHILLED_WATER = 1
STEAM = 2
HOT_WATER = 3

SERIES_KEY = ["building_id", "meter"]

# Sentinel value for a feature whose lookup found no match.
UNKNOWN = -1
