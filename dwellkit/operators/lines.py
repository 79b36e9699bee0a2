"""The sensors' text feed: ``zone mac rssi`` separated by single spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Token rules of a feed line: zone as unsigned digits, RSSI as signed digits.
# \A and \z anchor the whole token ($ would also match before a final \r or \n).
ZONE_TOKEN = r"\A[0-9]+\z"
RSSI_TOKEN = r"\A[+-]?[0-9]+\z"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line into zone, device and RSSI, flagging what cannot be read.

    The line is split at every single space with empty tokens kept, so two
    spaces shift the fields and the line is rejected. The first three tokens
    must be an int zone (leading zeros allowed), a non-empty device and an
    int RSSI (trailing white space such as a carriage return dropped);
    further tokens are ignored. Rejected rows keep NULL fields.
    """
    tokens = F.split(F.col(line_col), " ", -1)
    zone_tok = F.get(tokens, 0)
    mac_tok = F.get(tokens, 1)
    rssi_tok = F.regexp_replace(F.get(tokens, 2), r"\s+\z", "")
    zone = F.when(zone_tok.rlike(ZONE_TOKEN), F.expr("try_cast(_z AS INT)"))
    rssi = F.when(rssi_tok.rlike(RSSI_TOKEN), F.expr("try_cast(_r AS INT)"))
    staged = lines.select("*", zone_tok.alias("_z"), mac_tok.alias("_m"), rssi_tok.alias("_r"))
    parsed = staged.select(
        *lines.columns,
        zone.alias("_zone"),
        F.when(F.length("_m") > 0, F.col("_m")).alias("_mac"),
        rssi.alias("_rssi"),
    )
    ok = F.col("_zone").isNotNull() & F.col("_mac").isNotNull() & F.col("_rssi").isNotNull()
    return parsed.select(
        *lines.columns,
        F.when(ok, F.col("_zone")).alias("zone_id"),
        F.when(ok, F.col("_mac")).alias("mac"),
        F.when(ok, F.col("_rssi")).alias("rssi"),
        ok.alias("accepted"),
    )


def to_lines(sightings: DataFrame) -> DataFrame:
    """Rows with zone, device and RSSI as ``zone mac rssi`` text, keeping ``ts``."""
    rows = sightings.where(
        F.col("zone_id").isNotNull() & F.col("mac").isNotNull() & F.col("rssi").isNotNull()
    )
    return rows.select(
        "ts", F.concat_ws(" ", F.col("zone_id").cast("string"), "mac", F.col("rssi").cast("string")).alias("line")
    )
