"""Token counts, spelling variants and source audits against plain versions."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.conftest import prose
from wikistow.llm import hashing, pretokens, source_audit, spelling, token_counts
from wikistow.llm.transducer import Transducer

_LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents in several languages and sources, with slips, repeated rows, NULLs and a very long word."""
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(120)]
    texts += [" ".join(re.sub("a", rng.choice(["", "aa", "é", "A"]), w, count=1) for w in t.split()) for t in texts[:60]]
    texts += [None, "", " \n", "ÀÉ×÷ don't <|endoftext|> 日本語", "a" * 30000, "a" * 30000 + "b", "a" * 30000] + texts[:8]
    rows = [(i - i % 50 // 49, t, ["en", "de", None, "xx"][i % 3 if i < 185 else 3], ["a", "b", "c", "", None][i % 5], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, place long").repartition(3)


def test_pretokens_match_the_pattern():
    rng, pattern = random.Random(3), pretokens.regex.compile(pretokens.PATTERN)
    signs = "abcdehinorstvlm  '''1\né.\t 日½ 🙂"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(5000)] + ["'s", "a'", "'ll't've "]
    for first, end, data, offsets in hashing.text_blocks(pa.array(texts)):
        starts, raw = pretokens.cut(data, offsets), data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(starts, np.append(starts[1:], len(data)))]
        assert pieces == [piece for text in texts[first:end] for piece in pattern.findall(text)]


@pytest.mark.parametrize("frequent", [1 << 17, 40, 0])
def test_token_counts(corpus, tokenizer, monkeypatch, frequent):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer)
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    got = token_counts.token_counts(corpus, tokenizer, limit=100).collect()
    want = []
    for r in corpus.collect():
        n = len(library.encode(r.text or "", add_special_tokens=False))
        want.append((r.doc_id, len((r.text or "").encode()), n, n > 100))
    assert sorted(map(tuple, got)) == sorted(want)
    assert token_counts.token_counts(corpus.limit(0), tokenizer).count() == 0


def _variants(rows):
    counts = Counter()
    for r in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            word = word.translate(_LOWER)
            code = zlib.crc32(f"{r.doc_id}:{word}".encode())
            if code % 97 == 0:
                word = word[:code % len(word)] + word[code % len(word) + 1:]
            counts[word] += 1
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters, near = {c for w in known for c in w}, defaultdict(set)
    for w in known:
        for i in range(len(w) if len(w) < 100 else 1):
            for other in (w[:i] + w[i + 1:], *(w[:i] + c + w[i + 1:] for c in letters)):
                if other in known and other != w:
                    near[w].add(other)
                    near[other].add(w)
    form = {w: min(near[w], key=lambda x: (-known[x], x), default=None) for w in known}
    form = {w: f if f and known[f] >= 2 * known[w] else None for w, f in form.items()}
    for w, n in known.items():
        root = w
        while form[root]:
            root = form[root]
        yield w, form[w], root, n, len(near[w]), known.get(form[w])


@pytest.mark.parametrize("letters", [1 << 17, 200])
def test_spelling_variants(corpus, monkeypatch, letters):
    monkeypatch.setattr(spelling, "CELL_LETTERS", letters)
    got = sorted(tuple(r) for r in spelling.spelling_variants(corpus).collect())
    want = sorted(_variants(corpus.collect()))
    assert got == want and sum(w[1] is not None for w in want) > 10
    assert spelling.spelling_variants(corpus.limit(0)).count() == 0


def test_transducer():
    rng = random.Random(1)
    keys = sorted({bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 7))) for _ in range(900)})
    asked = [*keys, b"zz", b"abcabcabc", b"ac"]
    ends = np.cumsum([len(k) for k in asked])
    vocabulary = Transducer(keys)
    state, place = vocabulary.read(np.frombuffer(b"".join(asked), dtype=np.uint8), ends - [len(k) for k in asked], ends)
    known = (state >= 0) & vocabulary.final[state]
    assert [p if k else None for k, p in zip(known, place)] == [keys.index(k) if k in keys else None for k in asked]
    assert len(vocabulary.final) < len(keys) / 2
    assert Transducer([]).size == 0


def _audit(rows):
    docs, uses, groups = Counter(), Counter(), set()
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        words = [w.translate(_LOWER) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        groups.add((lang, source))
        docs.update((lang, w) for w in set(words))
        uses.update((lang, source, w) for w in words)

    def shares(counts):
        return [1 + 10**9 * (n + 2) // (sum(counts) + 2 * len(counts)) for n in counts]

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    for lang in {lang for lang, _ in groups}:
        terms = [w for k, w in docs if k == lang and docs[k, w] >= 10]
        counts = {s: [uses[lang, s, w] for w in terms] for k, s in groups if k == lang}
        common, share = shares([sum(x) for x in zip(*counts.values())]), {s: shares(c) for s, c in counts.items()}
        for s, c in counts.items():
            pairs = [(-sum(map(distance, share[s], share[o])), o.encode()) for o in counts if o != s]
            best = [(-distance(p, q), w.encode()) for w, n, p, q in zip(terms, c, share[s], common) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:10])):
                yield from ((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found))


@pytest.mark.parametrize("frequent, matrix", [(1 << 20, 1 << 18), (15, 30), (0, 1)])
def test_divergence(corpus, monkeypatch, frequent, matrix):
    monkeypatch.setattr(source_audit, "FREQUENT", frequent)
    monkeypatch.setattr(source_audit, "MATRIX", matrix)
    got = sorted(tuple(r) for r in source_audit.divergence(corpus).collect())
    want = sorted(_audit(corpus.collect()))
    assert got == want and {w[0] for w in want if w[2] == "term"} >= {"en", "de", ""} and any(w[0] == "xx" for w in want)
    assert source_audit.divergence(corpus.limit(0)).count() == 0


def test_shares_do_not_overflow():
    for count, total, terms in ((10**14, 10**15, 10**9), (0, 10**15, 1), (7, 7, 1)):
        got = source_audit._shares(np.array([count]), np.array([total]), terms)
        assert got.tolist() == [1 + 10**9 * (count + 2) // (total + 2 * terms)]
