"""Document operators against plain versions on small rows, odd ones included.

All texts here are made up for the tests.
"""

import dataclasses
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from cumbre.llm import byte_bpe, language_id, packing, quality_model, quality_rules, repeats, simhash, substring_dedup, suffix_array_dedup
from cumbre.llm.jobs import tokenizer_file
from cumbre.llm.text import WordCache

PASSAGE = " ".join(f"shared{i}" for i in range(30))
SCHEMA = "doc_id long, text string, row string, id long, result int"  # names that the operators use inside


def words(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


TEXTS = [
    words(1, 80), words(1, 80), None, "", "   \n ", "é", words(2, 60) + " " + PASSAGE, PASSAGE + " " + words(3, 70),
    "der " * 300, "der " * 300 + "und", "a" * 3000, words(4, 40) + "\n" + PASSAGE.upper(), words(5, 4000), "x\x00y " * 40,
    "été  à\tla\r\nplage 🙂 " * 12, words(2, 60) + ", " + PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "r", 7, 1) for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, None, None), (3, "", "r", 7, 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def by_id(df):
    return {r["doc_id"]: r for r in df.where("doc_id is not null").collect()}


def test_statistics_and_verdict(docs):
    out = quality_rules.judge_quality(docs, into="result")
    assert out.columns == docs.columns and out.count() == docs.count()
    for i, r in by_id(out).items():
        w = (TEXTS[i] or "").encode().split()
        windows = list(zip(w, w[1:], w[2:]))
        times = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(3)}
        assert (r["result"]["n_words"], r["result"]["n_repeat_words"]) == (len(w), len(covered))
        assert r["result"]["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))
        assert not (r["result"]["base_failed"] and r["result"]["kept"])


def test_rule_order_does_not_change_the_verdict(docs, monkeypatch):
    verdicts = []
    for order in (list(quality_rules.RULES), list(quality_rules.RULES)[::-1]):
        monkeypatch.setattr(quality_rules, "rule_order", lambda *a, order=order: order)
        verdicts.append({i: r["result"]["kept"] for i, r in by_id(quality_rules.judge_quality(docs, into="result")).items()})
    assert verdicts[0] == verdicts[1]


def test_language(spark, docs):
    train = spark.createDataFrame(
        [("the house is by the river and the trees", "en"), ("das haus steht an dem fluss und den bäumen", "de"), (None, "de"), ("x", None)] * 9, "text string, lang string")
    model = language_id.fit(train)
    assert model.predict("the river and the house")[0] == "en" and model.predict("den fluss und das haus")[0] == "de"
    assert model.predict(None) == model.predict("12 -- !") == ("und", 0.0)
    assert 0 <= model.predict("жук")[1] <= 1 and model.predict("жук")[0] in model.languages
    assert language_id.identify(docs, model, into="row").count() == docs.count()
    assert language_id.fit(train.limit(0)).predict("the house") == ("und", 0.0)


def test_more_than_eight_languages(spark):
    rows = [(f"{c * 3}a{c * 2} " * 20, c) for c in "bcdfghjklmnp"]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert all(model.predict(t)[0] == lang for t, lang in rows)


def test_learned_quality_on_unseen_rows(spark, docs):
    good = [(words(i, 60 + i), 1) for i in range(60)]
    bad = [(words(i, 60).replace(" ", "$$$ ") if i % 2 else words(i, 60).upper().replace(" ", "!! "), 0) for i in range(30)]
    model = quality_model.fit(spark.createDataFrame(good[:40] + bad[:20] + [(None, 1)], "text string, quality int"), pairs=2000)
    unseen = quality_model.score_quality(spark.createDataFrame(good[40:] + bad[20:], "text string, quality int"), model, into="s")
    assert all((r["s"] >= 0.5) == r["quality"] for r in unseen.collect())
    assert quality_model.score_quality(docs, model, into="id").where("id between 0 and 1").count() == docs.count()
    assert quality_model.fit(spark.createDataFrame(good[:3], "text string, quality int")) is None


def test_fingerprint_counts_bits_of_all_shingles():
    text = "One two THREE four five two three four"
    w = text.lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(len(w) - 2)]
    want = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0 and simhash.fingerprint(b"One") == xxhash.xxh64_intdigest(b"one", 42)


@pytest.mark.parametrize("chunk", [100_000, 7])
def test_fingerprints_within_three_bits_are_connected(spark, chunk):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(30)] + [0]
    values = set(seeds)
    for s in seeds:
        for _ in range(12):
            s ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5)))
            values.add(s)
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, chunk).collect()
    assert all(0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a, b in pairs:
            parent[root(a)] = root(b)
        out = {}
        for v in signed:
            out.setdefault(root(v), set()).add(v)
        return {frozenset(g) for g in out.values()}

    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert groups(links) == groups(near)


def test_one_document_of_each_group_stays(docs):
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    assert {0, 2} <= set(ids) and not {1, 3, 4} & set(ids)  # exact copies, and texts without words
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def removed(units, seen_before, size):
    gone = set()
    for s in range(len(units) - size + 1):
        if seen_before(units[s : s + size], s):
            gone.update(range(s, s + size))
    return gone


def test_passages_that_began_earlier_go(docs):
    first, want = {}, {}
    for i, t in enumerate(TEXTS):
        w = (t or "").encode().split()
        gone = removed(w, lambda x, s: first.setdefault(tuple(x), (i, s)) != (i, s), 20)
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    out = substring_dedup.remove_repeated_passages(docs, into="rest")
    assert out.count() == docs.count()
    assert {i: tuple(r["rest"]) for i, r in by_id(out).items()} == want
    nameless = [r["rest"] for r in out.where("doc_id is null").collect()]
    assert sorted(r["n_words"] - r["n_removed"] for r in nameless) == [0, 0]  # a copy, and a null text


def test_byte_strings_of_earlier_documents_go(docs):
    first, want = {}, {}
    for i, t in enumerate(TEXTS):
        b = (t or "").encode()
        gone = removed(b, lambda x, s: first.setdefault(x, i) != i, 50)
        spans = sum(k - 1 not in gone for k in gone)
        want[i] = (len(b), len(gone), spans, bytes(x for k, x in enumerate(b) if k not in gone))
    out = suffix_array_dedup.remove_long_repeats(docs, into="rest")
    assert {i: (*r["rest"][:3], bytes(r["rest"][3])) for i, r in by_id(out).items()} == want
    assert suffix_array_dedup.remove_long_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("remove, size", [(substring_dedup.remove_repeated_passages, 20), (suffix_array_dedup.remove_long_repeats, 50)])
def test_runs_around_a_common_phrase_do_not_all_meet(spark, monkeypatch, remove, size):
    phrase = " ".join(f"common{i}" for i in range(12))
    texts = [f"{words(2 * i, 14, 10**6)} {phrase} {words(2 * i + 1, 14, 10**6)}" for i in range(5000)]
    texts += [" ".join(texts[7].split()[5:33]), "new " + texts[8]]
    original = repeats.remove_repeats

    def bounded(docs, search, *others):
        def resolve(runs, ids):
            assert len(runs) < 2500
            return search.resolve(runs, ids)
        return original(docs, dataclasses.replace(search, resolve=resolve), *others)

    monkeypatch.setattr(repeats, "remove_repeats", bounded)
    out = by_id(remove(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), into="rest"))
    first = {}
    for i, t in enumerate(texts):
        units = t.split() if size == 20 else t.encode()
        gone = removed(units, lambda x, s: first.setdefault(tuple(x), i) != i, size)
        assert out[i]["rest"]["n_removed"] == len(gone), i


def test_repeats_with_zero_bytes_are_found():
    texts = [b"a\0\0\0", b"\0\0\0\0a", b"xa\0\0", b"\0\0"]
    found = {(int(t), int(p) + i) for n, ts, ps in suffix_array_dedup.maximal_repeats(texts, 3) for t, p in zip(ts, ps) for i in range(n - 2)}
    assert found == {(0, 0), (0, 1), (1, 0), (1, 1), (2, 1)}


def test_maximal_repeats_have_all_occurrences():
    found = {(n, tuple(sorted(zip(t.tolist(), p.tolist())))) for n, t, p in suffix_array_dedup.maximal_repeats([b"xabcdy", b"zabcdw", b"qabcr"], 3)}
    assert found == {(4, ((0, 1), (1, 1))), (3, ((0, 1), (1, 1), (2, 1)))}


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.BytePairEncoder(tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(docs, library):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks, into="row"), ranks, ids_col="row", into="result")
    for i, r in by_id(out).items():
        assert r["row"] == library.encode_ordinary(TEXTS[i] or "") and bytes(r["result"]) == (TEXTS[i] or "").encode()


def test_random_strings_encode_like_the_library(library):
    encoder = byte_bpe.BytePairEncoder(tokenizer_file("byte_bpe_50k.tiktoken").read_bytes())
    rng = random.Random(5)
    for _ in range(3000):
        letters = rng.choice(["ab", "a", "the in", "aehinorst", "  \n\t a", "é  x ", "=-_*"])
        text = "".join(rng.choice(letters) for _ in range(rng.choice([1, 9, 60, 200])))
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_packing_is_gapless_and_tight(docs, library):
    cut = packing.pieces(docs, tokenizer_file("byte_bpe_50k.json").read_text(), size=256, end_id=2)
    placed = packing.pack(cut, size=256).collect()
    sequences, texts = {}, {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        texts.setdefault(r["doc_id"], []).append((r["start"], r["piece"], r["length"], bytes(r["ids"])))
    for slots in sequences.values():
        ends = [0, *[a + n for a, n in sorted(slots)]]
        assert [a for a, _ in sorted(slots)] == ends[:-1] and ends[-1] <= 256
    for i, t in enumerate(TEXTS):
        if i != 3:  # that id occurs twice
            parts = sorted(texts[i])
            ids = b"".join(p[3] for p in parts)
            assert ids == b"".join(x.to_bytes(4, "little") for x in [*library.encode_ordinary(t or ""), 2])
            assert [p[1] for p in parts] == list(range(len(parts))) and all(p[2] == 256 for p in parts[1:])
    least = -(-sum(r["length"] for r in placed) // 256)
    assert len(sequences) <= least + 2
    assert packing.pack(cut.limit(0), size=256).count() == 0


def test_plan_places_every_rank_once():
    rng = random.Random(1)
    counts = {n: rng.choice([1, 2, 50, 10_000]) for n in range(1, 101)}
    used, by_length = Counter(), Counter()
    for length, first, ranks, sequence, each, offset in packing.plan(counts, 100):
        assert by_length[length] == first and offset + each * length <= 100
        by_length[length] += ranks
        used[sequence] += 1
    assert by_length == counts


def test_folds_leave_out_rows_without_id(spark):
    from cumbre.llm.text import in_fold

    rows = spark.range(400).withColumn("id", F.when(F.col("id") > 3, F.col("id")))
    share = rows.select(F.sum(in_fold("id", 4, 2).cast("int")), F.count("*")).first()
    assert 60 < share[0] < 140 and share[1] == 400


def test_full_word_cache_keeps_the_first_words():
    def encode(text):  # two ids for each word, the first of which tells that a blank comes before
        return [i for w in text.split(" ")[text.startswith(" ") :] for i in (1, len(w))]

    cache, first = WordCache(encode, np.array([False, True] + [False] * 20), limit=3, keep=2), None
    for text in ["a bb ccc dddd eeeee", "a bb ccc ffffff", "a bb ccc dddd"]:
        assert np.frombuffer(cache.ids(text), "<u4").tolist() == [i for w in text.split() for i in (1, len(w))]
        first = first or list(cache.known)[:2]
        assert list(cache.known)[:2] == first and len(cache.known) <= 5
