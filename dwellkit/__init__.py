"""dwellkit: presence and dwell-time analytics on Spark.

Wi-Fi sensors in each zone hear probe requests from visitors' phones. This
package turns those sightings -- raw 802.11 captures, sensor feed lines or
typed rows, in batch or as a stream -- into 10-second signal statistics,
keeps the windows strong and busy enough to mean a device is present,
groups them into sessions closed by 60 seconds of silence, and reports the
resulting visits per zone: counts in a time range, mean dwell, occupancy,
footfall and data-quality findings.

Layout:
    functions/  column expressions (frame bytes, times, ids, text)
    sources/    table schemas, readers and sinks
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs over a directory of tables
    streaming/  Structured Streaming versions of the jobs
"""

from dwellkit.defaults import (
    GAP_S,
    MIN_COUNT,
    MIN_RSSI,
    MIN_WINDOWS,
    WATERMARK_S,
    WINDOW_S,
)

__all__ = ["GAP_S", "MIN_COUNT", "MIN_RSSI", "MIN_WINDOWS", "WATERMARK_S", "WINDOW_S"]
