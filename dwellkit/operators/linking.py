"""Link the random addresses one phone rotates through.

Phones probe with locally administered (random) addresses and change them
over time. When one random address goes silent and another appears right
after in the same zone, with a similar signal (and, when both have probed
for named networks, at least one network in common), they are taken to be
the same phone. Each address links to at most one successor and one
predecessor (mutual best match by smallest hand-over gap), so links form
chains; every chain is one phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.functions.times import seconds_between


def is_random_address(mac) -> F.Column:
    """Locally administered bit (0x02) of the first octet set."""
    first = F.conv(F.substring(mac, 1, 2), 16, 10).cast("int")
    return F.coalesce(first.bitwiseAND(2) == 2, F.lit(False))


def address_spans(sightings: DataFrame) -> DataFrame:
    """First and last sighting of each random address: time, zone, signal."""
    rows = sightings.where(
        F.col("mac").isNotNull() & F.col("ts").isNotNull() & F.col("zone_id").isNotNull()
        & F.col("rssi").isNotNull() & is_random_address(F.col("mac"))
    )
    # One aggregate over the whole struct, so that zone and signal come from the same row when times tie.
    seen = F.struct("ts", "zone_id", "rssi")
    return rows.groupBy("mac").agg(F.min(seen).alias("first"), F.max(seen).alias("last"))


def probed_networks(ssids: DataFrame) -> DataFrame:
    """Named networks each address asked for (``mac``, ``ssid``), distinct."""
    return ssids.where(F.col("ssid").isNotNull() & (F.length("ssid") > 0)).select("mac", "ssid").distinct()


def handover_links(spans: DataFrame, networks: DataFrame, max_gap_s: int = 60,
                   max_rssi_diff: int = 10) -> DataFrame:
    """Mutual-best (prev_mac, next_mac) links between consecutive addresses.

    A band join on (zone, minute bucket): an address's last sighting meets
    first sightings in the same zone in its own or the next buckets only.
    """
    bucket_s = max_gap_s
    ends = spans.select(
        F.col("mac").alias("prev_mac"), F.col("last.ts").alias("end_ts"), F.col("last.zone_id").alias("zone_id"),
        F.col("last.rssi").alias("end_rssi"),
        F.explode(F.array(*[F.floor(F.unix_seconds(F.col("last.ts")) / bucket_s) + k for k in (0, 1)])).alias("_b"),
    )
    starts = spans.select(
        F.col("mac").alias("next_mac"), F.col("first.ts").alias("start_ts"), F.col("first.zone_id").alias("zone_id"),
        F.col("first.rssi").alias("start_rssi"),
        F.floor(F.unix_seconds(F.col("first.ts")) / bucket_s).alias("_b"),
    )
    gap = seconds_between(F.col("end_ts"), F.col("start_ts"))
    cand = ends.join(starts, ["zone_id", "_b"]).where(
        (F.col("prev_mac") != F.col("next_mac")) & (gap > 0) & (gap <= max_gap_s)
        & (F.abs(F.col("end_rssi") - F.col("start_rssi")) <= max_rssi_diff)
    ).select("prev_mac", "next_mac", gap.alias("gap_s"))

    # Networks: compatible unless both probed named networks and share none.
    named = networks.groupBy("mac").agg(F.count(F.lit(1)).alias("_n"))
    # From the candidates to the first address's networks, then to the second's:
    # a network that many phones ask for pairs nobody by itself.
    shared = (cand.select("prev_mac", "next_mac")
              .join(networks.withColumnRenamed("mac", "prev_mac"), "prev_mac")
              .join(networks.withColumnRenamed("mac", "next_mac"), ["next_mac", "ssid"])
              .select("prev_mac", "next_mac").distinct().withColumn("_shared", F.lit(True)))
    cand = (cand.join(named.select(F.col("mac").alias("prev_mac"), F.col("_n").alias("_np")), "prev_mac", "left")
            .join(named.select(F.col("mac").alias("next_mac"), F.col("_n").alias("_nn")), "next_mac", "left")
            .join(shared, ["prev_mac", "next_mac"], "left")
            .where(F.col("_np").isNull() | F.col("_nn").isNull() | F.col("_shared").isNotNull()))

    best_next = Window.partitionBy("prev_mac").orderBy("gap_s", "next_mac")
    best_prev = Window.partitionBy("next_mac").orderBy("gap_s", "prev_mac")
    ranked = cand.select("prev_mac", "next_mac", "gap_s",
                         F.row_number().over(best_next).alias("_rn"))
    ranked = ranked.select("*", F.row_number().over(best_prev).alias("_rp"))
    return ranked.where((F.col("_rn") == 1) & (F.col("_rp") == 1)).select("prev_mac", "next_mac", "gap_s")


def chain_heads(links: DataFrame) -> DataFrame:
    """For every address on a chain, the first address of its chain.

    Pointer jumping: each round replaces an address's pointer by its
    pointer's pointer, so a chain of length L resolves in log2(L) rounds of
    one join each. Only the count of unresolved rows reaches the driver.
    """
    nodes = links.select(F.col("prev_mac").alias("mac")).union(links.select(F.col("next_mac").alias("mac"))).distinct()
    ptr = nodes.join(links.select(F.col("next_mac").alias("mac"), F.col("prev_mac").alias("up")), "mac", "left") \
        .select("mac", F.coalesce("up", "mac").alias("up")).checkpoint()
    while True:
        nxt = ptr.alias("a").join(ptr.alias("b"), F.col("a.up") == F.col("b.mac")).select(
            F.col("a.mac").alias("mac"), F.col("b.up").alias("up"), (F.col("b.up") != F.col("a.up")).alias("_moved")
        ).checkpoint()
        moved = nxt.where("_moved").count()
        ptr = nxt.drop("_moved")
        if moved == 0:
            return ptr.select("mac", F.col("up").alias("head"))

def link_addresses(sightings: DataFrame, ssids: DataFrame, max_gap_s: int = 60,
                   max_rssi_diff: int = 10) -> DataFrame:
    """One row per random address: the phone it belongs to and its chain size.

    ``phone_id`` is the chain's first address; unlinked addresses are their
    own phone.
    """
    spans = address_spans(sightings)
    links = handover_links(spans, probed_networks(ssids), max_gap_s, max_rssi_diff)
    heads = chain_heads(links)
    with_heads = spans.join(heads, "mac", "left").select(
        "mac", F.coalesce("head", "mac").alias("phone_id"),
        F.col("first.ts").alias("first_seen"), F.col("last.ts").alias("last_seen"),
    )
    sizes = with_heads.groupBy("phone_id").agg(F.count(F.lit(1)).alias("n_addresses"))
    return with_heads.join(sizes, "phone_id").select("mac", "phone_id", "n_addresses", "first_seen", "last_seen")
