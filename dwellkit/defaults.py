"""Default parameters of the presence model.

These are the values the deployed sensor pipeline was configured with:
10-second aggregation windows, a presence test of mean signal >= -80 dBm
over at least 3 sightings, sessions closed after 60 seconds of silence,
and visits that need at least two passing windows.
"""

WINDOW_S = 10
MIN_RSSI = -80.0
MIN_COUNT = 3
GAP_S = 60
MIN_WINDOWS = 2
WATERMARK_S = 10
