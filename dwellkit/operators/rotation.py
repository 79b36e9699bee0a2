"""Follow phones through their changing random addresses by what survives a
change: the order of information elements and the running sequence number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.sources.sinks import stored

COUNTER = 4096
MAX_STEP = 64
MAX_SILENCE_S = 120


def address_spans(traces: DataFrame) -> DataFrame:
    """``mac, first, last``: each address's first and last frame by time, sequence
    number and elements. Frames without an address, number or elements do not
    count. Copies add nothing, and partial results are merged before the shuffle."""
    known = traces.where(F.col("mac").isNotNull() & F.col("seq").isNotNull() & F.col("elements").isNotNull())
    frame = F.struct(F.unix_micros("ts").alias("t"), "seq", "elements")
    return known.groupBy("mac").agg(F.min(frame).alias("first"), F.max(frame).alias("last"))


def possible_changes(spans: DataFrame, max_silence_s: int = MAX_SILENCE_S, max_step: int = MAX_STEP) -> DataFrame:
    """``rank, a, b``: address ``b`` may follow ``a``, as it starts soon after with
    the same elements and a slightly higher number. Smaller ``rank`` is likelier.

    Addresses meet only if elements, time slot and number slot agree, so that a
    common phone model does not make a hot key.
    """
    slot_us = max_silence_s * 1_000_000
    slots = COUNTER // max_step
    t_slot = lambda t: F.floor(t / F.lit(slot_us))
    n_slot = lambda n: F.floor(n / F.lit(max_step))
    near = F.array(F.lit(0), F.lit(1))
    a = spans.select(F.col("mac").alias("a"), "last", F.explode(near).alias("_dt")).select("*", F.explode(near).alias("_dn")).select(
        "a", "last", F.col("last.elements").alias("elements"), (t_slot(F.col("last.t")) + F.col("_dt")).alias("_t"),
        F.pmod(n_slot(F.col("last.seq")) + F.col("_dn"), F.lit(slots)).alias("_n"))
    b = spans.select(F.col("mac").alias("b"), "first", F.col("first.elements").alias("elements"), t_slot(F.col("first.t")).alias("_t"),
                     F.pmod(n_slot(F.col("first.seq")), F.lit(slots)).alias("_n"))
    silence = F.col("first.t") - F.col("last.t")
    step = F.pmod(F.col("first.seq") - F.col("last.seq"), F.lit(COUNTER))
    pairs = a.join(b, ["elements", "_t", "_n"]).where((F.col("a") != F.col("b")) & (silence > 0) & (silence <= slot_us) & step.between(1, max_step))
    return pairs.select(F.struct(step.alias("step"), silence.alias("silence"), "a", "b").alias("rank"), "a", "b")


def best_links(pairs: DataFrame) -> DataFrame:
    """``a, b``: pairs in order of ``rank``, each unless a better one already has
    its ``a`` or its ``b``.

    A pair that is the best of both its addresses is linked whatever the others
    are. Each round links all of these at once and drops the pairs that they rule
    out. The best pair left always qualifies, so rounds end. Only a
    count reaches the driver, and every round is written out.
    """
    best_of_both = (F.col("rank") == F.min("rank").over(Window.partitionBy("a"))) & (F.col("rank") == F.min("rank").over(Window.partitionBy("b")))
    linked, open_ = None, stored(pairs, "address_pairs")
    while open_.count():
        new = stored(open_.select("a", "b", best_of_both.alias("_best")).where("_best").select("a", "b"), "address_links")
        linked = new if linked is None else linked.unionByName(new)
        open_ = stored(open_.join(new.select("a"), "a", "left_anti").join(new.select("b"), "b", "left_anti"), "address_pairs")
    return pairs.select("a", "b").limit(0) if linked is None else linked


def phones(traces: DataFrame) -> DataFrame:
    """``mac, phone_id, previous_mac, position``: the chain of addresses that each
    address belongs to, named by its first, and its place in it, from 1.

    Each round doubles how far back an address looks along its chain.
    """
    spans = stored(address_spans(traces), "address_spans")
    links = best_links(possible_changes(spans))
    chain = spans.select("mac").join(links.select(F.col("b").alias("mac"), F.col("a").alias("previous_mac")), "mac", "left")
    back = stored(chain.select("mac", "previous_mac", F.coalesce("previous_mac", "mac").alias("phone_id"),
                               F.when(F.col("previous_mac").isNull(), 0).otherwise(1).cast("bigint").alias("steps")), "address_chains")
    while True:
        ahead = back.where(F.col("steps") > 0).select(F.col("mac").alias("phone_id"), F.col("phone_id").alias("_next"), F.col("steps").alias("_more"))
        moved = back.join(ahead, "phone_id", "left")
        if moved.where(F.col("_next").isNotNull()).isEmpty():
            return back.select("mac", "phone_id", "previous_mac", (F.col("steps") + 1).alias("position"))
        back = stored(moved.select("mac", "previous_mac", F.coalesce("_next", "phone_id").alias("phone_id"),
                                   (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps")), "address_chains")


def phones_by_zone(traces: DataFrame, found: DataFrame) -> DataFrame:
    """Distinct phones and distinct addresses of each zone and UTC day."""
    heard = traces.where(F.col("mac").isNotNull()).select("zone_id", F.to_date("ts").alias("day"), "mac").distinct()
    return heard.join(found.select("mac", "phone_id"), "mac").groupBy("zone_id", "day").agg(
        F.count_distinct("phone_id").alias("phones"), F.count(F.lit(1)).alias("addresses"))


def link_accuracy(found: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: of the links ``found`` (``mac, previous_mac``), the share that is
    ``right``, and of those in ``truth`` the share ``missed``."""
    made = found.where(F.col("previous_mac").isNotNull()).select("mac", "previous_mac", F.lit(1).alias("_f"))
    both = made.join(truth.select("mac", "previous_mac", F.lit(1).alias("_t")), ["mac", "previous_mac"], "full")
    hits = F.count(F.when(F.col("_f").isNotNull() & F.col("_t").isNotNull(), 1))
    return both.agg((hits / F.nullif(F.count("_f"), F.lit(0))).alias("right"), (1 - hits / F.nullif(F.count("_t"), F.lit(0))).alias("missed"))
