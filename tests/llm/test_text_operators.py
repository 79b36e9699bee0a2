"""Each text operator against a brute-force version, an exact round trip or
held-out accuracy. All texts are made up for the tests and include nulls,
empty and blank texts, repeated rows and control strings."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dwellkit.llm import bitsliced, chat, decontamination, katz, language, pieces, quality, simhash, tokens, toxicity
from dwellkit.llm.storage import stored
from dwellkit.runtime import checkpoint_root

ODD = [None, "", "  \n\t ", "a", "Éa b's,\nc  d \n e", "x" * 5000, "same text here again", "same text here again"]


def _words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def _docs(spark, texts):
    """``source`` and ``score`` are extra columns that operators must not trip over."""
    return spark.createDataFrame([(i, t, "s", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, source string, score double")


def _file(name, mode="rb"):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), mode) as f:
        return f.read()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_katz_probabilities_sum_to_one(spark, order):
    docs = _docs(spark, ["a b a B c a b", "a b d b a", None, "c c c c c c c a a a a a a a a b"])
    model = katz.train_katz(docs, order)
    vocabulary = model.words.select("w").unionByName(spark.createDataFrame([(99,)], "w long"))
    contexts = [f"h{k}" for k in range(1, order)]
    rows = vocabulary if order == 1 else katz.tokens(docs, order, []).select(*contexts).distinct().join(vocabulary, F.lit(True))
    rows = rows.join(model.words, "w", "left").withColumn("p1", F.coalesce("p1", F.lit(model.unknown)))
    for k in range(1, order):
        rows = katz._back_off(rows, model.ngrams[k - 1], model.weights[k - 1], k)
    for row in rows.groupBy(*contexts).agg(F.sum(f"p{order}").alias("total")).collect():
        assert row.total == pytest.approx(1)


def test_katz_scores_every_text(spark):
    docs = _docs(spark, ODD)
    found = {r.doc_id: r for r in katz.score_katz(docs, katz.train_katz(docs)).collect()}
    assert {i: r.n_tokens for i, r in found.items()} == {i: len((t or "").encode().split()) + 1 for i, t in enumerate(ODD)}
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in found.values())


def test_katz_matches_plain_counts(spark):
    """Scores against a model of plain dictionaries, with unseen words and pairs."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefgh", [40, 20, 9, 5, 3, 2, 1, 1], k=rng.randint(0, 30))) for _ in range(80)]
    train, words, pairs, context = texts[:60], Counter(), Counter(), Counter()
    sequences = [["<s>", *t.split(), "</s>"] for t in texts]
    for s in sequences[: len(train)]:
        words.update(s[1:])
        pairs.update(zip(s, s[1:]))
        context.update(s[:-1])

    def discounts(counts):
        found = katz.good_turing(Counter(counts.values()))
        return {k: c * found[c - 1] if c <= katz.CUTOFF else float(c) for k, c in counts.items()}

    total, one, two = sum(words.values()), discounts(words), discounts(pairs)
    divisor = total + (min(words.values()) > katz.CUTOFF)
    p1 = {w: d / divisor for w, d in one.items()}
    unknown = 1 - sum(p1.values())

    def chance(h, w):
        own = {b: c for (a, b), c in pairs.items() if a == h}
        if not own:
            return p1.get(w, unknown)
        n = context[h] + (min(own.values()) > katz.CUTOFF)
        if w in own:
            return two[h, w] / n
        return (1 - sum(two[h, b] for b in own) / n) / (1 - sum(p1[b] for b in own)) * p1.get(w, unknown)

    docs = _docs(spark, texts)
    found = {r.doc_id: r for r in katz.score_katz(docs, katz.train_katz(docs.where("doc_id < 60"))).collect()}
    for i, s in enumerate(sequences):
        assert found[i].score == pytest.approx(sum(np.log10(chance(h, w)) for h, w in zip(s, s[1:])))
        assert found[i].base_score == pytest.approx(sum(np.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in s[1:]))


def test_katz_without_training_texts(spark):
    docs = _docs(spark, ["a b", None])
    model = katz.train_katz(docs.limit(0))
    assert {(r.doc_id, r.n_tokens, r.n_known, r.score) for r in katz.score_katz(docs, model).collect()} == {(0, 3, 0, 0.0), (1, 1, 0, 0.0)}
    assert katz.score_katz(docs.limit(0), model).count() == 0


def test_katz_keeps_rare_pairs_in_little_space(spark):
    """Almost every pair of these made-up texts is its own, as in real ones."""
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(3000)) for _ in range(1000)) for _ in range(200)]
    root = checkpoint_root(spark).removeprefix("file:")

    def size():
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    before = size()
    model = katz.train_katz(_docs(spark, texts))
    pairs = model.ngrams[0].count()
    assert pairs > 190_000 and size() - before < 16 * pairs


def test_katz_words_end_at_ascii_blanks():
    texts = pa.array(["", " a\x1cB \x0b\u00a0É\t", None, "A\x1cb\r\n"])
    hashes, sizes, at = katz.word_hashes(texts)
    assert sizes.tolist() == [1, 3, 1, 2] and hashes[at[[0, 3, 4, 6]]].tolist() == [katz.END] * 4
    assert at[1] == at[5] != at[2]
    assert katz.word_hashes(texts[1:2])[1].tolist() == [3]


def test_distinct_words_take_few_calls_to_the_tokenizer(monkeypatch):
    encoder = tokens.WordEncoder(_file("byte_bpe_50k.json", "r"))
    rng, texts = random.Random(6), []
    monkeypatch.setattr(encoder, "_encode", lambda own, encode=encoder._encode: texts.extend(own) or encode(own))
    said = [_words(rng, "abdeilnorstéß語", 500) for _ in range(4)] + ["", "a"]
    found = [*encoder.encode(said)]
    assert len(texts) < 20
    assert [np.frombuffer(x, np.uint32).tolist() for x in found] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in said]


def test_repeated_words_are_encoded_once(monkeypatch):
    """Whatever blanks and signs stand around them."""
    encoder = tokens.WordEncoder(_file("byte_bpe_50k.json", "r"))
    rng, sent = random.Random(9), []
    monkeypatch.setattr(encoder, "_encode", lambda own, encode=encoder._encode: sent.extend(own) or encode(own))
    words = _words(rng, "abdeilnorstéß語", 200).split()
    between = [" ", "  ", ".\n\n", '" ', " (", "'s ", "\t", "\u00a0"]
    said = ["".join(rng.choice(words) + rng.choice(between) for _ in range(300)) for _ in range(100)]
    found = [*encoder.encode(said)]
    assert sum(map(len, sent)) < sum(map(len, said)) / 10
    assert [np.frombuffer(x, np.uint32).tolist() for x in found] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in said]


@pytest.mark.parametrize("kept", [0, 1 << 20])
def test_parts_are_cut_where_the_tokenizer_splits(monkeypatch, kept):
    monkeypatch.setattr(tokens, "KEPT_PARTS", kept)
    monkeypatch.setattr(tokens, "SLICE", 2000)
    encoder = tokens.WordEncoder(_file("byte_bpe_50k.json", "r"))
    rng = random.Random(10)
    signs = [*"ab1 2'.-\n\r\t\x0b\x1c\x85\0", " ", "  ", "'s", "'ll", "é", "e\u0301", "語", "²", "\u00a0", "\u2009", "\u3000", "»", "😀", "the"]
    said = ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(3000)]
    found = [np.frombuffer(x, np.uint32).tolist() for x in encoder.encode(said)]
    assert found == [x.ids for x in encoder.tokenizer.encode_batch(said, add_special_tokens=False)]


def test_tokenizers_with_other_rules_encode_whole_texts():
    from tokenizers import Tokenizer, pre_tokenizers

    library = Tokenizer.from_str(_file("byte_bpe_50k.json", "r"))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    said = ["one, two", "", "three\nfour"]
    found = [np.frombuffer(x, np.uint32).tolist() for x in tokens.WordEncoder(library.to_str()).encode(said)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in said]


def test_distinct_pieces_are_not_merged_in_python(monkeypatch):
    model = pieces.PieceModel(_file("piece_bpe_32k.model"))
    monkeypatch.setattr(model, "whole_chain", None)
    said = _words(random.Random(7), "abdeilnorstéß語", 500)
    assert np.frombuffer(model.encode_units(pieces.marked(said)), np.int32).tolist() == model.library.encode(said)


def test_long_runs_of_backslashes_render_fast():
    text = "\\" * 1_000_000
    for said in (text, text + "x", text + "</turn>", "x" + text + "### "):
        turn, start, end = chat.render_turn("user", said)
        assert list(chat.parse_turns(turn)) == [("user", said)]


def test_toxicity_catches_unseen_spellings():
    rng = random.Random(1)
    insults = ["florbag", "zquimp"]
    texts = [_words(rng, "abdeilnorst", 60) for _ in range(240)]
    toxic = np.array([i % 3 == 0 for i in range(240)])
    texts = [t + f" {rng.choice(insults)}{rng.choice('aeiou')} {rng.choice(insults)}s " + _words(rng, "abdeilnorst", 30) if x else t for t, x in zip(texts, toxic)]
    model = toxicity.fit_toxicity(texts, toxic.astype(int))
    bad = [_words(rng, "abdeilnorst", 40) + " florbagged zquimpy " + _words(rng, "abdeilnorst", 300) for _ in range(20)]
    good = [_words(rng, "abdeilnorst", 300) for _ in range(20)]
    assert (model.score(bad) >= 0.7).mean() >= 0.9 and (model.score(good) >= 0.7).mean() <= 0.1
    assert model.score([None, "", " \n"]).tolist() == [0, 0, 0]


def test_exact_top_rows(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 0.2, (300, 6)).round(1)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [1.0])]
    vectors = stored(bitsliced.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "test_vectors")
    whole = np.floor(values * 256).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        expected |= {(q, rank, int(i), int(score[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in bitsliced.top_matches(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected
    empty = vectors.limit(0)
    assert bitsliced.top_matches(empty, empty).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.integers(-9, 9, 3 if i % 4 else 5) for i in range(40)}
    table = spark.createDataFrame([(i, [x / 256 for x in v.tolist()]) for i, v in rows.items()] + [(99, [])], "vec_id long, embedding array<double>")
    vectors = stored(bitsliced.quantised(table), "test_vectors")
    expected = set()
    for q, own in rows.items():
        scores = sorted((-int(v @ own), i) for i, v in rows.items() if i != q and len(v) == len(own))[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in bitsliced.top_matches(vectors, vectors).collect()} == expected


def test_quality_rules(spark):
    rng = random.Random(2)
    good = [_words(rng, "abdeilnorst", rng.randint(5, 90)) + "." for _ in range(150)]
    texts = [t if i % 2 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)]
    docs = _docs(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.train_quality(docs, labels.where("doc_id < 100"))
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 2 == 1) for i in range(100, 150)]) >= 0.95
    odd = quality.score_quality(_docs(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_languages():
    rng = random.Random(4)
    kinds = {"aa": "aeioubdg", "bb": "öäüstrch", "cc": "éèçlmnop"}
    rows = [(_words(rng, kinds[k], 30), k) for k in kinds for _ in range(40)]
    model = language.fit_language([t for t, _ in rows], [k for _, k in rows])
    found, score = model.predict([_words(rng, kinds[k], 20) for k in kinds] + [None, "", "12 !?"])
    assert found == [*kinds, "und", "und", "und"] and score[3:].tolist() == [0, 0, 0] and (score[:3] > 0.5).all()


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    assert (tokens.unpack(tokens.pack(ids, bits), bits)[:1001] == ids).all()


def test_packed_files_read_back(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = _file("byte_bpe_50k.json", "r")
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(["a", "the", "é", ".", " ", "  ", "\n", " \n", "'s", "5", "!", "中"]) for _ in range(30)) for _ in range(200)]
    folder = f"file://{tmp_path}/ids"
    tokens.write_ids(_docs(spark, texts), folder, definition)
    found = tokens.map_documents(spark.read.parquet(f"{folder}/files"), folder, "doc_id long, start long, n long, crc long", tokens.id_digest)
    library, start, expected = Tokenizer.from_str(definition), 0, []
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in found.collect()) == expected


@pytest.mark.parametrize("file_ids", [1, 1 << 24])
def test_documents_without_an_id_are_packed_first(spark, tmp_path, monkeypatch, file_ids):
    monkeypatch.setattr(tokens, "FILE_IDS", file_ids)
    docs = spark.createDataFrame([(-5, "a b"), (None, "same"), (0, "c"), (None, "same")], "doc_id long, text string").coalesce(1)
    folder = f"file://{tmp_path}/ids"
    tokens.write_ids(docs, folder, _file("byte_bpe_50k.json", "r"))
    found = tokens.map_documents(spark.read.parquet(f"{folder}/files"), folder, "doc_id long, start long, n long, crc long", tokens.id_digest).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -5, 0]
    assert [r.start for r in found] == [sum(r.n for r in found[:i]) for i in range(4)]


def test_added_tokens_get_their_own_id():
    from tokenizers import Tokenizer

    definition = _file("byte_bpe_50k.json", "r")
    library = Tokenizer.from_str(definition)
    # Made up for the test: texts that hold the end marker.
    texts = ["one <|endoftext|> two", "one.<|endoftext|>two, three", "<|endoftext|>", "a\n<|endoftext|> \n b", "<|endof text|>", "one two"]
    found = [np.frombuffer(x, "<u4").tolist() for x in tokens.WordEncoder(definition).encode(texts)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert found[2] == [library.token_to_id("<|endoftext|>")]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(6)
    base = [_words(rng, "abcdefgh", 60) for _ in range(60)]
    texts = ODD + base + [t.replace(" ", "  ", 3).upper() for t in base[:20]] + [t + " tail" for t in base[:30]]
    found = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    prints = np.array([found[i].fingerprint for i in range(len(texts))], np.int64).view(np.uint64)
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 4)) for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert prints[0] == prints[1] == prints[2] == 0 and group[2] == 0


def test_trees_miss_no_link():
    rng = np.random.default_rng(7)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = values[:800].copy()
    for _ in range(4):
        near ^= np.uint64(1) << rng.integers(0, 64, 800).astype(np.uint64)
    values = np.unique(np.concatenate([values, near]))
    tree, links = simhash.Shards(values[:500], 8), []
    shards = {}
    for shard, some, home in tree.place(values, 4):
        shards.setdefault(shard, ([], []))[not home].append(some)
    for own, other in shards.values():
        links += zip(*simhash.linked(np.concatenate(own or [values[:0]]), np.concatenate(other or [values[:0]]), 4))
    at = {v: i for i, v in enumerate(values.tolist())}
    a, b = (np.array([at[int(x[k])] for x in links]) for k in (0, 1))
    i, j = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4)
    assert (simhash._forest(len(values), a, b) == simhash._forest(len(values), i, j)).all()


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = [_words(rng, "abcdefgh", n) for n in (5, 12, 30, 30, 45)] + ["too short", None, ""]
    texts = ODD + [_words(rng, "abcdefgh", 80) for _ in range(10)]
    for item in items[:5]:
        w = item.split()
        for cut in (0, 1, len(w) // 12, len(w) // 4):
            texts.append(" ".join([_words(rng, "abcdefgh", 20), *w[cut:], _words(rng, "abcdefgh", 9)]).upper())
        texts.append(" ".join([_words(rng, "abcdefgh", 7), *w[: len(w) // 2], "changed", *w[len(w) // 2 + 1 :]]))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.benchmark_leaks(_docs(spark, texts), table).collect()}

    def shingles(text):
        w = (text or "").lower().split()
        return [tuple(w[i : i + 5]) for i in range(len(w) - 4)]

    expected = {}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            own, a = shingles(item), shingles(text)
            if own and a:
                shared = [(sum((Counter(w) & Counter(own)).values()), len(w)) for s in range(max(1, len(a) - len(own) + 1)) for w in [a[s : s + len(own)]]]
                best = max(m / (n + len(own) - m) for m, n in shared)
                if best >= 0.8:
                    expected[i, k] = pytest.approx(best)
    assert found == expected and len(expected) >= 10


def test_leaks_in_texts_and_items_that_share_an_id(spark):
    rng = random.Random(12)
    items = [_words(rng, "abcdefgh", 30) for _ in range(4)]
    table = spark.createDataFrame([(1, items[0]), (1, items[1]), (1, items[2]), (2, items[3])], "item_id long, text string")
    # The passages start at the same word, so their windows do too.
    rows = [(i, items[i]) for i in range(3)] + [(7, _words(rng, "abcdefgh", 30) + " " + items[k]) for k in (0, 3)] + [(None, items[3])]
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert Counter(map(tuple, found)) == Counter([(0, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0), (7, 1, 1.0), (7, 2, 1.0), (None, 2, 1.0)])


def test_leaks_with_an_unlike_fingerprint(spark):
    """Made-up items and copies whose last word is changed: eight of nine shingles
    are the same, but SimHashes of the whole passages differ in over 20 bits."""
    items = [(i, " ".join(f"w{i}x{k}" for k in range(13))) for i in (1079, 10032, 11197, 11389)]
    docs = [(i, text.rsplit(" ", 1)[0] + " other") for i, text in items]
    found = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(i, i, 0.8) for i, _ in items]


def test_fingerprints_of_windows_select(spark):
    rng = random.Random(14)
    rows = [(i, [rng.getrandbits(64) - (1 << 63) for _ in range(40)]) for i in range(6)]
    docs = rows + [(6, rows[0][1][:9] + rows[1][1][:2]), (7, [x ^ 3 for x in rows[2][1]]), (8, [x ^ 7 for x in rows[3][1]]), (9, rows[4][1][:4])]
    frames = [spark.createDataFrame(r, f"{key} long, shingles array<long>") for r, key in ((docs, "doc"), (rows, "entry"))]

    def prints(shingles, n):
        return [sum(1 << b for b in range(64) if sum(x >> b & 1 for x in shingles[i : i + n]) * 2 > n) for i in range(len(shingles) - n + 1)]

    for length in (1, 3, 5):
        own = {k: prints(x, length) for k, x in rows}
        expected = {(d, k) for d, x in docs for k in own if any((a ^ b).bit_count() <= 2 for a in prints(x, length) for b in own[k])}
        found = decontamination.near_windows(*frames, length).collect()
        assert sorted(map(tuple, found)) == sorted(expected) and (7, 2) in expected and (8, 3) not in expected


def test_pieces_equal_the_library_and_decode(spark):
    import sentencepiece

    model = _file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(9)
    texts = ODD + ["".join(rng.choice(["a", "in", "the", " ", "  ", "\n", "é", "中", "🎉", "0", "."]) for _ in range(n)) for n in range(0, 900, 30)]
    texts.append("".join(rng.choice("abehint中") for _ in range(1500)))  # nowhere to cut safely
    parts = pieces.decode_pieces(pieces.encode_pieces(_docs(spark, texts), model, chunk=150), model).orderBy("part").collect()
    ids, read = {}, {}
    for r in parts:
        ids.setdefault(r.doc_id, []).extend(r.ids)
        read[r.doc_id] = read.get(r.doc_id, "") + r.text
    assert ids == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert read == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_of_long_texts_with_repeated_and_missing_ids(spark):
    import sentencepiece

    model = _file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(11)
    one, other, third = (_words(rng, "abdeilnorst", 120) for _ in range(3))
    big = (1 << 53) + 1  # not exact as a float
    rows = [(big, one), (big, one), (big, other), (big, "short"), (None, third), (None, third), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, long = [], {}
    for r in pieces.encode_pieces(docs, model, chunk=150, decoded=True).orderBy("part").collect():
        if r.row is None:
            whole.append((r.doc_id, r.text, r.ids))
        else:
            doc_id, text, ids = long.get(r.row, (r.doc_id, "", []))
            assert doc_id == r.doc_id
            long[r.row] = doc_id, text + r.text, ids + r.ids
    assert Counter(map(str, [*whole, *long.values()])) == Counter(str((i, t, library.encode(t))) for i, t in rows)


def test_chat_reads_back_as_it_was(spark):
    rng = random.Random(10)
    bits = ["\\", "### ", "</turn>", "\n", "a", ": ", "#", "</tur", "n>", "é"]
    for _ in range(3000):
        role, text = ("".join(rng.choice(bits) for _ in range(rng.randint(0, 8))) for _ in range(2))
        turn, start, end = chat.render_turn(role, text)
        assert list(chat.parse_turns(turn * 2)) == [(role, text)] * 2 and chat._unescape(turn[start:end]) == text
    rows = [(1, 1, "assistant", "b\\"), (1, 0, "user", None), (1, 0, "user", None), (2, None, None, "</turn>")]
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (3, 2, 1, 0)


def test_long_items_with_repeats(spark):
    """A made-up item of 10,000 words, a third of them one line over and over, in a
    text where every tenth hundred of words is changed."""
    rng = random.Random(9)
    line = _words(rng, "abdeilnorst", 20)
    item = " ".join([_words(rng, "abdeilnorst", 3300), *[line] * 170, _words(rng, "abdeilnorst", 3300)])
    words = item.split()
    changed = [_words(rng, "xyz", 1) if i // 100 % 10 == 9 and i % 100 < 50 else w for i, w in enumerate(words)]
    docs = _docs(spark, [_words(rng, "abdeilnorst", 700) + " " + " ".join(changed) + " " + _words(rng, "abdeilnorst", 900), " ".join([line] * 600)])
    found = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 1)]
    shingles = lambda ws: Counter(zip(*[ws[i:] for i in range(5)]))
    shared = (shingles(words) & shingles(changed)).total()
    assert found[0].similarity == pytest.approx(shared / (2 * (len(words) - 4) - shared), abs=0.002)
