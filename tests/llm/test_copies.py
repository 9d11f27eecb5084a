"""Fingerprints, near duplicates and components against plain versions."""

import hashlib
import random

import pytest

from tests.llm import brute_force as plain
from wikistow.llm import fingerprints, near_dedup
from wikistow.llm.components import components


def test_edited_fingerprints(documents):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents).collect()}
    order = sorted(((r.doc_id, r.text or "") for r in documents.collect()), reverse=True)
    assert len(rows) == len(order)
    errors, same = [], {}
    for i, (doc_id, text) in enumerate(order):
        following = order[(i + 1) % len(order)][1]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + following[:cut]
        row = rows[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert same.setdefault(text, row.fingerprint) == row.fingerprint
        a, b, c = (plain.shingles(t, 5) for t in (text, edited, following))
        errors += [row.near_edited - plain.likeness(a, b), row.near_next - plain.likeness(a, c)]
    assert max(map(abs, errors)) < 0.12


def test_next_row_with_repeated_and_missing_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    got = {(r.k, r.v): r.n for r in fingerprints.with_next(rows, "k", {"n": "v"}, buckets=3).collect()}
    assert got == {(2, "c"): "a", (1, "a"): "b", (1, "b"): "d", (None, "d"): "c"}


@pytest.mark.parametrize("block", [1024, 5])
def test_near_duplicates(documents, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", block)
    sets = {r.doc_id: plain.shingles(r.text, 4, lower=True) for r in documents.collect()}

    def linked(a, b):
        return sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])

    want = plain.components(sets, linked)
    got = near_dedup.near_duplicates(documents, shingle_words=4).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_copies_on_empty_and_repeated_rows(spark, documents):
    assert near_dedup.near_duplicates(documents.limit(0)).count() == 0
    assert fingerprints.edited_fingerprints(documents.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, "a b c d e f", 0), (1, "a b c d e f", 0), (2, "a b c d e f", 0)],
                                  "doc_id long, text string, digest int")
    assert [r.component_id for r in near_dedup.near_duplicates(twice).collect()] == [1, 1, 1]


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, b) for b in range(101, 140)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    rng.shuffle(edges)
    pairs = {frozenset(e) for e in edges}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    want = plain.components(nodes, lambda a, b: frozenset((a, b)) in pairs)
    got = components(spark.createDataFrame(edges + edges[:5], "a long, b long")).collect()
    assert len(got) == len(nodes) and {r.node: r.component for r in got} == want


def test_postings_and_signatures_are_never_broadcast(spark, tmp_path):
    rows = [(i, list(range(near_dedup.COORDINATES))) for i in range(3)]
    spark.createDataFrame(rows, "rep long, signature array<int>").write.parquet(f"{tmp_path}/classes")
    links = near_dedup._candidate_links(spark.read.parquet(f"{tmp_path}/classes"))
    assert {end for link in links.collect() for end in link} == {0, 1, 2}
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
