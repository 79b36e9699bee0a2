"""Shards of made-up documents: sizes, places and moves between versions."""

import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dwellkit.llm import sharding
from dwellkit.llm.jobs import document_shards

SCHEMA = "doc_id long, text string, shard string, _row string"


def _rows(n, rng=random.Random(1)):
    return [(i, "é" * rng.randint(0, 400) if i % 9 else None, "x", "y") for i in range(n)]


def test_shards_are_equal_and_slots_have_no_gaps(spark, tmp_path):
    rows = _rows(6000) + [(None, "no id", "x", "y")] * 1500 + [(7, "again" * 60, "x", "y")] * 1500
    table = spark.createDataFrame(rows, SCHEMA)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_shards(spark, str(tmp_path)).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == expected
    sizes, places = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) <= 1.01 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_empty_table_has_no_shards(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_shards(spark, str(tmp_path)).count() == 0


def test_another_shard_only_takes_slots_in(spark, tmp_path):
    rng = random.Random(2)
    held = spark.createDataFrame([(i, 0, rng.randint(1, 1000)) for i in range(500)], "_vslot int, _part int, bytes long")
    old = sharding.write_map(sharding.deal_slots(held, 4), str(tmp_path), 0)
    new = sharding.write_map(sharding.deal_slots(held, 5, old), str(tmp_path), 1)
    moves = old.join(new.withColumnRenamed("shard", "to"), ["_vslot", "_part"]).join(held, ["_vslot", "_part"]).collect()
    assert len(moves) == 500 and {r.to for r in moves if r.to != r["shard"]} == {4}
    loads = Counter()
    for r in moves:
        loads[r.to] += r.bytes
    assert max(loads.values()) <= 1.05 * min(loads.values())
    again = sharding.deal_slots(held, 5, new)
    assert again.join(new, ["_vslot", "_part", "shard"], "left_anti").count() == 0
    assert sharding.read_map(spark, str(tmp_path), 0).agg(F.max("shard")).first()[0] == 3
