"""Every corpus job and pipeline stage as registered, on small tables against plain versions. All texts are made up."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from cumbre.llm import byte_bpe, jobs
from cumbre.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LETTERS = {"xa": "aeioubcd", "yb": "klmnpyuo"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 7))) for _ in range(n))


def make_documents():
    rng = random.Random(11)
    passage = text(rng, "xa", 70)
    rows = []
    for i in range(240):
        lang = ("xa", "yb")[i % 3 == 0]
        body = text(rng, lang, rng.randint(60, 200))
        if i % 5 == 4:
            body = body.upper().replace(" ", " $$ ")  # bad quality
        if i % 20 == 7:
            body += "\n" + passage
        rows.append((i, body, lang, "s", len(body)))
    rows += [(240 + i, rows[2 * i][1], rows[2 * i][2], "s", rows[2 * i][4]) for i in range(10)]
    rows += [(250, None, "xa", None, None), (251, "", None, "s", 0), (252, "12 -- 34", "yb", "s", 8), (253, "a\n\na\nb\na", None, "s", 8)]
    return rows


DOCS = make_documents()


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(DOCS, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 4), None) for i, *_ in DOCS[:240]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.BytePairEncoder(tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def found(df):
    rows = df.collect()
    out = {r["doc_id"]: r.asDict() for r in rows}
    assert len(rows) == len(out) == len(DOCS)
    return out


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def fold(i, n):
    return zlib.crc32(str(i).encode()) % n


def test_quality_verdicts(spark, root):
    out = found(jobs.quality_verdicts(spark, root))
    for i, t, *_ in DOCS:
        w = (t or "").split()
        lines = [x for x in (t or "").split("\n") if x.split()]
        times = Counter(windows := list(zip(w, w[1:], w[2:])))
        repeated = {k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(3)}
        r = out[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(w), sum(map(len, w)), sum((t or "").count(c) for c in "#*$%&|<>"))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r["base_failed"] and r["kept"])
        if 60 <= len(w) and i % 5 != 4 and i < 240:
            assert r["kept"]


def test_languages_of_held_out_documents(spark, root):
    out = found(jobs.document_languages(spark, root))
    for i, t, lang, *_ in DOCS:
        assert out[i]["held_out"] == (fold(i, 4) == 2) and 0 <= out[i]["score"] <= 1
        assert out[i]["lang_pred"] == ("und" if i in (250, 251, 252) else out[i]["lang_pred"] if i == 253 else lang)


def test_quality_of_held_out_documents(spark, root):
    out = found(jobs.quality_scores(spark, root))
    for i, *_ in DOCS:
        assert out[i]["held_out"] == (fold(i, 3) == 1) and out[i]["predicted"] == (out[i]["score"] >= 0.5) and 0 <= out[i]["score"] <= 1
        assert i >= 240 or out[i]["predicted"] == (i % 5 != 4)


def test_similar_documents_are_grouped(spark, root):
    out = found(jobs.similar_documents(spark, root))
    prints = {i: int(r["fingerprint"], 16) for i, r in out.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    assert {i: r["component_id"] for i, r in out.items()} == group
    assert all(group[240 + i] == group[2 * i] for i in range(10)) and group[250] == group[251] == 250


def test_token_round_trip(spark, root, library):
    out = found(jobs.token_round_trip(spark, root))
    for i, t, *_ in DOCS:
        ids = library.encode_ordinary(t or "")
        assert (out[i]["n_tokens"], out[i]["ids_sha256"], out[i]["decoded_sha256"]) == (len(ids), sha(" ".join(map(str, ids))), sha(t or ""))


def test_packed_sequences(spark, root, library):
    pieces, sequences = {}, {}
    for r in jobs.packed_sequences(spark, root).collect():
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t, *_ in DOCS:
        ids = [*library.encode_ordinary(t or ""), 2]
        ends = np.cumsum([0, *[p[2] for p in sorted(pieces[i])]])
        assert ends[-1] == len(ids)
        assert sorted(pieces[i]) == [(k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(ends, ends[1:]))]
    for slots in sequences.values():
        ends = [0, *[a + n for a, n in sorted(slots)]]
        assert [a for a, _ in sorted(slots)] == ends[:-1] and ends[-1] <= 1024


@pytest.mark.parametrize("job, size", [(jobs.without_repeated_passages, 20), (jobs.without_long_repeats, 50)])
def test_repeats_are_removed(spark, root, job, size):
    out, first = found(job(spark, root)), {}
    for i, t, *_ in DOCS:
        units, gone = (t or "").split() if size == 20 else (t or "").encode(), set()
        for s in range(len(units) - size + 1):
            place = (i, s) if size == 20 else i
            if first.setdefault(tuple(units[s : s + size]), place) != place:
                gone.update(range(s, s + size))
        kept = [x for k, x in enumerate(units) if k not in gone]
        assert (out[i]["n_removed"], out[i]["kept_sha256"]) == (len(gone), sha(" ".join(kept) if size == 20 else bytes(kept)))
        assert size == 20 or out[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_stages_keep_columns_and_clean_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).toArrow(), SCHEMA)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    good = {i for i in range(240) if i % 5 != 4}
    assert not {250, 251, 252} & set(kept["language"]) and set(range(250)) <= set(kept["language"])
    assert good <= set(kept["quality"]) and not {i for i in range(240) if i % 5 == 4} & set(kept["quality"])
    assert good <= set(kept["near_duplicates"]) and not {240 + i for i in range(10)} & set(kept["near_duplicates"])
    texts = {i: t for i, t, *_ in DOCS}
    assert all(kept["repeated_passages"][i] == texts[i] for i in good if i % 20 != 7)
    assert all(len(kept["repeated_passages"][i]) < len(texts[i]) - 300 for i in good if i % 20 == 7 and i > 7)
    assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(kept["repeated_passages"])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables_and_nulls(spark, root, name, stage):
    rows = [(1, None, None, None, None), (None, None, None, None, None), (2, "", None, None, 0), (None, text(random.Random(1), "xa", 80), None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert stage(spark, docs.limit(0), root).count() == 0
    assert stage(spark, docs, root).count() <= 4
