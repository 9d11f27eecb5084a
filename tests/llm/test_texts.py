"""Encoding, quality, secrets, toxicity and mixing."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force as plain
from tests.llm.conftest import prose
from wikistow.llm import hashing, mixing, quality, secret_scan, toxicity
from wikistow.llm.bpe import Bpe, Codec, read_vocabulary


def test_bpe_matches_the_reference_library(tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer)
    codec, rng = Codec(read_vocabulary(tokenizer)), random.Random(2)
    texts = ["", None, " ", "a  b", "\n x\t \n y ", "aaaaaaa" * 300, "<|endoftext|>a <|endoftext|>", "I'll don't 're",
             "日本語 text ½²3", "🙂🙂 é  x"]
    texts += ["".join(rng.choice("abcdehinorst  '1\né.") for _ in range(rng.randrange(150))) for _ in range(2000)]
    texts += ["ab" * 20000, "the" * 3000 + " x"]  # words far beyond the length that is guessed step by step
    ids, bounds = codec.encode(pa.array(texts, pa.string()))
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want
    assert codec.decode(ids.astype(np.int64), bounds) == [t or "" for t in texts]


def test_bpe_columns(spark, documents, tokenizer):
    bpe = Bpe(spark, tokenizer)
    rows = documents.select("text", bpe.encode("text").alias("ids")).select("text", bpe.decode("ids").alias("back"))
    assert all(r.back == (r.text or "") for r in rows.collect())


def _repeated(found):
    places = defaultdict(list)
    for i in range(len(found) - 7):
        places[tuple(found[i:i + 8])].append(i)
    return len({w for at in places.values() if len(at) > 1 for i in at for w in range(i, i + 8)})


def test_quality(documents):
    rows = {r.doc_id: r for r in quality.quality_report(documents).collect()}
    for r in documents.collect():
        text, found, got = r.text or "", plain.words(r.text), rows[r.doc_id]
        lines = [x for x in text.split("\n") if plain.words(x)]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            _repeated(found))
        failed = len(found) < 20 or 100 * _repeated(found) > 30 * len(found)
        assert got.base_failed == failed
        assert got.kept == (not failed and "***" not in text), text[:80]
    assert quality.quality_report(documents.limit(0)).count() == 0


def test_rules_keep_a_clean_corpus():
    prior, weights = quality.fit_rules([((False, False), 1000), ((True, False), 3)])
    assert prior + sum(w[1] for w in weights) > 0


def test_secrets(spark):
    key, random_text = "AKIA" + "ABCD2345EFGH6789", "q7Rz0LmX4vT9bK2sW8yN5cJ1"  # made up for this test
    texts = [f'é token = "{key.lower()}" and {key}', f"see {random_text} here", "deadbeef" * 3 + " g", "password: abc",
             "einheitsverbererauflichkeiten 123e4567-e89b-12d3-a456-426614174000 2024-01-02/2024-01-03", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = df.select("doc_id", "text", secret_scan.secret_spans(df, "text").alias("s"))
    got = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.s] for r in rows.collect()}
    assert got == {0: [("assign", f'token = "{key.lower()}'), ("access", key)], 1: [("entropy", random_text)],
                   2: [("hex", "deadbeef" * 3)], 3: [], 4: [], 5: [], 6: []}
    masked = {r.doc_id: r.t for r in rows.select("doc_id", secret_scan.redact("text", "s").alias("t")).collect()}
    assert masked[0] == 'é [secret]" and [secret]' and masked[1] == "see [secret] here" and masked[5] is None


def test_secret_report_matches_a_plain_scan(spark):
    # Made-up credentials, some inside others, one repeated row, and texts without any.
    key, code = "Zq7Xw2Lp9Vt4Rk8Jm3Bn6Hd1", "0123456789abcdef01234567"
    texts = [f"é token={code} {key} AKIA{'Q7' * 9} api_key: '{key}'", f"{key} secret={key} {key}", f"{code}, {'ab' * 11}, passwd=12345",
             "AKIA" + "A" * 15 + " TOKEN=abcdef", "", None, f"{key} secret={key} {key}"]
    forms = [("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.secret_report(df).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        known = sorted((m.start(), k, m.end()) for k, (_, form, least) in enumerate(forms)
                       for m in re.finditer(form, text or "") if len(m[1]) >= least)
        keys = [(m.start(), 3, m.end()) for m in re.finditer(key, text or "") if not any(a <= m.start() and m.end() <= b for a, _, b in known)]
        names = [name for name, _, _ in forms] + ["entropy"]
        base, spans = (",".join(f"{a}".join((f"{names[k]}:", f":{b}")) for a, k, b in found) for found in (known, sorted(known + keys)))
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(k == kind for _, k, _ in known) for kind in range(3)]
        assert got[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert got[i].spans == spans


def test_random_letters_are_secrets():
    allowed = re.compile("|".join(secret_scan.ALLOWED))
    # Keys made up for this test: letters only, in one case, with a separator, and with a last digit.
    for key in ("qRzLmXvTbKsWyNcJpHdFgQtB", "xqzjvkwpbnmtrlghcdfsyqkx", "qRzLmXvTbKsW/yNcJpHdFgQt", "qRzLmXvTbKsWyNcJpHdFgQt7"):
        assert secret_scan.find_secrets(f"see {key} here", allowed) == [(4, 3, 4 + len(key))]
    for name in ("Rechtsschutzversicherungsgesellschaften", "HTTPServerConnectionPoolManager", "MAX_RETRY_COUNT_PER_REQUEST",
                 "home/user/Documents/Projects/2024", "z" * 50, "abcdefghijklmnopqrstuvwxyz", "1" + "z" * 50):
        assert secret_scan.find_secrets(name, allowed) == []


def test_window_entropy_matches_direct_computation():
    rng = random.Random(4)
    for _ in range(50):
        run = "".join(rng.choice("abcXYZ019"[:rng.randint(2, 9)]) for _ in range(40))
        limit = next(bits for form, bits in secret_scan.LIMITS if form.fullmatch(run))
        covered = set()
        for i in range(len(run) - secret_scan.WINDOW + 1):
            window = run[i:i + secret_scan.WINDOW]
            shares = [window.count(c) / len(window) for c in set(window)]
            if -sum(p * math.log2(p) for p in shares) >= limit - 1e-9:
                covered.update(range(i, i + secret_scan.WINDOW))
        assert {i for a, b in secret_scan.random_spans(run) for i in range(a, b)} == covered


def test_toxicity_on_held_out_texts():
    # Made-up insults stand for toxic words; "snarfle" is misspelt in the held-out texts only.
    rng = random.Random(3)

    def text(toxic, words):
        found = prose(rng, rng.randint(5, 150)).split()
        for _ in range(2 * toxic):
            found.insert(rng.randrange(len(found)), rng.choice(words))
        return " ".join(found)

    labels = np.array([i % 4 == 0 for i in range(400)], dtype=int)
    weights, bias = toxicity.train([text(t, ["snarfle", "blimpkin"]) for t in labels], labels, 0.25)
    held_out = pa.array([text(t, ["snarffle", "blimpkins"]) for t in labels] + ["", None])
    scores = np.concatenate([toxicity._score_block(d, o, weights, bias) for _, _, d, o in hashing.text_blocks(held_out)])
    assert np.mean((scores[:400] >= 0.3) == labels) > 0.9
    assert scores[400] == scores[401] < 0.3


def test_toxicity_without_labels(spark, documents):
    labels = spark.createDataFrame([(1, None), (4, 0)], "doc_id long, toxic int")
    rows = toxicity.toxicity_report(documents, labels).collect()
    assert len(rows) == documents.count() and len({r.score for r in rows}) == 1


def test_mixing(spark, documents):
    ids = sorted(r.doc_id for r in documents.collect())
    mixed = mixing.mixing_schedule(documents)
    assert sorted(r.doc_id for r in mixed.select("doc_id").distinct().collect()) == ids
    assert mixed.agg({"pass": "max"}).first()[0] <= 2
    assert mixing.mixing_schedule(documents.limit(0)).count() == 0
    shares = spark.createDataFrame([("a", 0.7), ("b", 0.2), ("c", 0.1)], "source string, share double")
    exponent = mixing.find_exponent(shares, entropy=1.4)
    parts = np.array([0.7, 0.2, 0.1]) ** exponent
    parts /= parts.sum()
    assert abs(-(parts * np.log2(parts)).sum() - 1.4) < 1e-3
    exponent = mixing.find_exponent(shares, max_repeats=3)
    assert abs((0.1 / 0.7) ** (exponent - 1) - 3) < 1e-3


def test_repeats_have_places_of_their_own(spark, documents):
    # Columns named like those of the plan do no harm.
    named = documents.selectExpr("*", "1 AS copies", "2 AS pass", "3 AS at", "4 AS block")
    rows = mixing.in_order(mixing.mix_sources(named)).collect()
    assert {r.copies for r in rows} == {1} and [r._at for r in rows] == sorted(r._at for r in rows)
    places = defaultdict(set)
    for r in rows:
        places[r.doc_id].add((r._pass, r._at))
    assert any(len(p) == 2 for p in places.values())
    assert all(len({at for _, at in p}) == len(p) and sorted(p) == sorted(p, key=lambda x: x[1]) for p in places.values())


def test_mixing_meets_a_budget(spark):
    # 64 blocks with about 16 documents of 10 words per source.
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', 10) AS text", "if(id % 3 = 0, 'small', 'large') AS source")
    for budget in (6000, 30000, 90000):
        taken = mixing.mix_sources(docs, budget=budget, max_repeats=1).groupBy("source").count().collect()
        assert abs(sum(r["count"] for r in taken) * 10 - budget) < 0.03 * 30000 and len(taken) == 2
