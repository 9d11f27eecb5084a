"""The data held in templates of wikitext, such as infoboxes and citations, as a table."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.session import ship_package

_MARK = re.compile(r"\{\{|\}\}|\[\[|\]\]|[|=]")
_CLOSES = {"}}": "{{", "]]": "[["}
_OUTER = " \t\r\n"
_ROWS = 10_000
_COLUMNS = ["page_id", "template_no", "template", "param", "value"]


def find_templates(text: str) -> list[tuple[int, int, list[tuple[str, int]]]]:
    """Start, end and own marks (``|`` and ``=`` with their places) of each template, by start.

    A closing mark ends the innermost open template or link if it is of that kind.  All other
    marks, and openings that nothing closes, are plain text.
    """
    opened, found = [], []
    for match in _MARK.finditer(text):
        mark = match[0]
        if mark in ("{{", "[["):
            opened.append((mark, match.start(), []))
        elif not opened:
            continue
        elif mark in ("|", "="):
            opened[-1][2].append((mark, match.start()))
        elif opened[-1][0] == _CLOSES[mark]:
            kind, start, own = opened.pop()
            if kind == "{{":
                found.append((start, match.end(), own))
    return sorted(found)


def parameters(text: str, start: int, end: int, own: list[tuple[str, int]]) -> tuple[str, dict[str, str]]:
    """A template's name and its parameters; those without a name are numbered from 1."""
    cuts = [place for mark, place in own if mark == "|"] + [end - 2]
    equals: dict[int, int] = {}
    piece = 0
    for mark, place in own:
        if mark == "|":
            piece += 1
        else:
            equals.setdefault(piece, place)
    values, number = {}, 0
    for piece, (before, after) in enumerate(zip(cuts, cuts[1:]), 1):
        if piece in equals:
            param, first = text[before + 1:equals[piece]].strip(_OUTER), equals[piece] + 1
        else:
            number += 1
            param, first = str(number), before + 1
        values[param] = text[first:after].strip(_OUTER)
    return text[start + 2:cuts[0]].strip(_OUTER), values


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for frame in frames:
        for page_id, text in zip(frame.page_id, frame.text):
            for number, template in enumerate(find_templates(text)):
                name, values = parameters(text, *template)
                for param, value in values.items():
                    rows.append((page_id, number, name, param, value))
                    size += len(value)
                    # Values of nested templates repeat text, so the length counts as well.
                    if len(rows) >= _ROWS or size >= 1 << 24:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=_COLUMNS)


def template_values(archive: DataFrame) -> DataFrame:
    """One row for each parameter of each template in the archive's wikitext pages.

    Columns: page_id, template_no (the template's place in its page, from 0), template (its name),
    param and value.  Of equal parameters the last counts.  Inner templates have rows of their own.
    """
    ship_package(archive.sparkSession)
    wikitext = archive.where("coalesce(content_model, '') in ('', 'wikitext')").where(F.contains("text", F.lit("{{")))
    return wikitext.select("page_id", "text").mapInPandas(
        _rows, "page_id bigint, template_no int, template string, param string, value string")
