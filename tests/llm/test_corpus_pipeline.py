"""Stages of the corpus pipeline on documents whose ids repeat or are missing.
All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def _text(rng, n=60):
    return " ".join("".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_one_document_of_each_group_stays(spark, tmp_path):
    rng = random.Random(1)
    twice, shared, other, lone, copied, unnamed = (_text(rng) for _ in range(6))
    rows = [(5, twice), (5, twice), (4, shared), (4, other), (None, lone), (None, copied), (3, copied), (2, copied), (None, unnamed), (None, unnamed)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(5, twice), (4, shared), (4, other), (None, lone), (2, copied), (None, unnamed)])


def test_leaks_are_dropped_by_row(spark, tmp_path):
    rng = random.Random(2)
    item, clean, other = (_text(rng, 30) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{clean} {item}"), (1, clean), (None, f"{item} {other}"), (None, other)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, clean), (None, other)])


#: Columns named like those that stages work with.
CLASHING = "doc_id long, text string, toxicity string, row_key string, row string, key long, score double"
EXTRA = ("mild", "k", "r", 5, 0.5)


def _labelled(spark, tmp_path, bad, column, schema=CLASHING):
    """240 made-up documents, every third spoilt by ``bad``, with labels for most."""
    rng = random.Random(3)
    rows = [(i, bad(rng, _text(rng)) if i % 3 == 0 else _text(rng) + ".", *EXTRA) for i in range(240)]
    spark.createDataFrame([(i, int(i % 3 == 0) if column == "toxic" else int(i % 3 > 0)) for i in range(200)], f"doc_id long, {column} int").write.parquet(f"{tmp_path}/labels.parquet")
    return spark.createDataFrame(rows + [(None, None, *EXTRA), (500, "", *EXTRA)], schema)


def test_poor_documents_are_dropped(spark, tmp_path):
    docs = _labelled(spark, tmp_path, lambda rng, text: text.upper().replace(" ", "!! "), "quality")
    kept = corpus_pipeline.drop_poor(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    found = {r.doc_id for r in kept.collect() if r.text}
    assert found == {i for i in range(240) if i % 3}


def test_toxic_documents_are_dropped_and_columns_stay(spark, tmp_path):
    docs = _labelled(spark, tmp_path, lambda rng, text: f"{text} {rng.choice(['florbag', 'zquimp'])}s zquimpy florbagged", "toxic")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {tuple(r)[2:] for r in rows} == {EXTRA}
    found = {r.doc_id for r in rows}
    clean = {i for i in range(240) if i % 3} | {None, 500}
    assert len(found & clean) >= 0.97 * len(clean) and len(found - clean) <= 4


def test_clashing_columns_stay_when_rows_are_dropped(spark, tmp_path):
    rng = random.Random(4)
    item, clean = _text(rng, 30), _text(rng)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, clean, *EXTRA), (2, clean, *EXTRA), (3, f"{_text(rng)} {item}", *EXTRA), (4, None, *EXTRA)], CLASHING)
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert once.columns == docs.columns and Counter(map(tuple, once.collect())) == Counter(tuple(r) for r in docs.collect() if r.doc_id != 2)
    rest = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert rest.columns == docs.columns and Counter(map(tuple, rest.collect())) == Counter(tuple(r) for r in docs.collect() if r.doc_id != 3)


def test_last_stage_encodes_every_document(spark, tmp_path):
    texts = ["some words here", None, "", "Ünï  code\n" * 5000]
    docs = spark.createDataFrame([(i, t, *EXTRA) for i, t in enumerate(texts)], CLASHING)
    found = {}
    for r in corpus_pipeline.encode(spark, docs, str(tmp_path)).orderBy("doc_id", "part").collect():
        found[r.doc_id] = found.get(r.doc_id, "") + r.text
    assert found == {i: t or "" for i, t in enumerate(texts)}
