"""The corpus pipeline stage by stage on small made-up documents."""

import corpus_pipeline
from tests.llm import brute_force as plain
from wikistow.session import stage


def test_stages(spark, documents, tokenizer, monkeypatch):
    import os
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(tokenizer))
    secret = "token = '0123456789abcdef01234567'"  # made up for this test
    marked = documents.selectExpr("doc_id", f'concat(text, " {secret}") AS text', "lang", "source", "n_chars", "1 AS _extra")
    docs, seen = marked, {}
    for name, function in corpus_pipeline.STAGES:
        docs = stage(function(spark, docs, ""), "test-stage")
        seen[name] = docs.collect()
        if name != "encoding":
            assert docs.columns == corpus_pipeline.COLUMNS
    texts = {r.doc_id: r.text for r in marked.collect()}
    good = {r.doc_id for r in seen["quality"]}
    assert good and all("***" not in texts[i] and len(plain.words(texts[i])) >= 20 for i in good)
    sets = {i: plain.shingles(texts[i], 5, lower=True) for i in good}
    groups = plain.components(sets, lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert {r.doc_id for r in seen["near duplicates"]} == set(groups.values())
    assert all(r.text.endswith(" [secret]'") and r.n_chars == len(r.text) for r in seen["secrets"])
    assert {r.doc_id for r in seen["mixing"]} == set(groups.values())
    assert len(seen["encoding"]) == len(seen["mixing"]) and all(r.round_trip for r in seen["encoding"])
