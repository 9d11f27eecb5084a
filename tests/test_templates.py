"""Template values against a plain reading that masks inner templates and links."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from wikistow import schemas
from wikistow.operators import templates
from wikistow.plans import jobs


def _plain(text):
    opened, spans, i = [], [], 0
    while i < len(text):
        two = text[i:i + 2]
        if two in ("{{", "[["):
            opened.append((two, i))
        elif two in ("}}", "]]"):
            if opened and opened[-1][0] == {"}}": "{{", "]]": "[["}[two]:
                spans.append((opened[-1][1], i + 2, opened.pop()[0]))
        else:
            i -= 1
        i += 2
    rows = {}
    for number, (start, end, _) in enumerate(sorted(s for s in spans if s[2] == "{{")):
        masked = list(text[start + 2:end - 2])
        for a, b, _ in spans:
            if start < a and b < end:
                masked[a - start - 2:b - start - 2] = "x" * (b - a)
        place, unnamed, name = start + 2, 0, None
        for piece in "".join(masked).split("|"):
            real, equals = text[place:place + len(piece)], piece.find("=")
            place += len(piece) + 1
            if name is None:
                name = real.strip(" \t\r\n")
                continue
            if equals < 0:
                unnamed += 1
            param = str(unnamed) if equals < 0 else real[:equals].strip(" \t\r\n")
            rows[number, param] = (name, real[equals + 1:].strip(" \t\r\n"))
    return rows


def _found(text):
    return {(number, param): (name, value) for number, template in enumerate(templates.find_templates(text))
            for name, values in [templates.parameters(text, *template)] for param, value in values.items()}


def test_nested_templates_and_odd_marks():
    assert _found("{{Box|a=1|{{B|x}}}}") == {(0, "a"): ("Box", "1"), (0, "1"): ("Box", "{{B|x}}"), (1, "1"): ("B", "x")}
    assert _found("{{ A=b | 1 = u=v |w| }} {{never [[closed}}") == {(0, "1"): ("A=b", "w"), (0, "2"): ("A=b", "")}
    pieces = random.Random(7)
    for _ in range(20_000):
        text = "".join(pieces.choices(["{{", "}}", "[[", "]]", "{", "}", "|", "=", "a", " ", "é\n"], k=pieces.randint(0, 24)))
        assert _found(text) == _plain(text), text


def test_rows_of_pages(spark):
    # Made-up pages: one without text, one that is no wikitext, one with many nested templates.
    deep = "{{t|" * 300 + "}}" * 300
    rows = [fx.base_row(1, "A", text=""), fx.base_row(2, "B", text=deep), fx.base_row(3, "C", text="{{x|y}}")]
    archive = spark.createDataFrame(rows, schemas.ARCHIVE)
    archive = archive.withColumns({"text": F.expr("nullif(text, '')"),
                                   "content_model": F.expr("if(page_id = 3, 'json', content_model)")})
    got = templates.template_values(archive).collect()
    assert sorted((r.page_id, r.template_no) for r in got) == [(2, i) for i in range(300)]
    assert templates.template_values(archive.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_templates(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    want = {}
    for r in jobs.archive_after_runs(spark, folder).where("coalesce(content_model, '') in ('', 'wikitext')").collect():
        want |= {(r.page_id, *key): value for key, value in _plain(r.text or "").items()}
    rows = jobs.template_values(spark, folder).collect()
    assert want and len(rows) == len(want)
    assert {(r.page_id, r.template_no, r.param): (r.template, r.value) for r in rows} == want
