"""The main text of web pages, as the region with the highest score.

A page becomes a row of words and tags.  Words score positive, tags negative,
and how much depends on the element they stand in; one linear scan finds the
run of blocks with the highest total.  The weights come from pages that label
their own content with an ``article`` or ``main`` element.  Elements that
say what they are (menus, headers, footers, sidebars, notices, adverts, forms,
scripts, styles, reader comments) are left out beforehand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikistow.session import ship_package

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_LEFT_OUT = frozenset("""aside button datalist dialog footer form head iframe menu nav noscript object optgroup
    option script select style svg template textarea title""".split())
_CONTENT = frozenset(("article", "main"))
#: Words in ``class``, ``id`` or ``role`` that mark an element as not part of the text.
_MARKS = frozenset("""ad ads adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu menubar
    nav navbar navigation newsletter notice notices pager pagination popup promo promotion related respond search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
#: Words that only say what kind of part a mark names, as in "share-buttons".
_PARTS = frozenset("""area bar block bottom box button buttons container content icons inner item items left link links
    list main outer page panel post posts right section site top wrap wrapper""".split())
#: Elements of running text.  Their ids are anchors made from headings, so they tell what the text is about.
_TEXT = frozenset("article blockquote dd dt figure h1 h2 h3 h4 h5 h6 li p pre table td th tr".split())
#: Elements whose start closes an open paragraph.
_END_P = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul li dd dt""".split())
#: Elements that close an open one of the same kind, and where the search for it ends.
_END_SAME = {"p": (("p",), ("button", "caption", "object", "table", "td", "template", "th")),
             "li": (("li",), ("menu", "ol", "ul")), "dt": (("dd", "dt"), ("dl",)), "dd": (("dd", "dt"), ("dl",)),
             "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")), "tr": (("tr",), ("table",))}
#: Elements with weights of their own; names that authors made up share one.
_KNOWN = _VOID | _INLINE | _LEFT_OUT | _CONTENT | _TEXT | _END_P | frozenset(
    "audio body caption canvas colgroup hgroup html legend map meter output picture progress tbody tfoot thead video".split())
_ABOUT = frozenset(("has", "no", "with", "without"))
_SEPARATOR = re.compile(r"[^a-z0-9]+")
#: Weight of a word or tag that no labelled page shows, and the doubt about the counts.
WORD, LINK_WORD, TAG = 1.0, -1.0, -0.25
PRIOR = 20


def _is_marked(tag: str, labels: list[tuple[str, list[str]]], content: bool) -> bool:
    """Whether an element's names say that it is not part of the text.

    Inside labelled content a name counts only as a whole, and the ids of
    sections are anchors like those of headings.
    """
    section = tag == "section" or ("class", ["section"]) in labels
    for name, parts in labels:
        if name == "id" and (tag in _TEXT or (section and content)):
            continue
        marks = _MARKS.intersection(parts)
        # "has-sidebar" tells about the page, not about this element.
        if marks and _ABOUT.isdisjoint(parts) and (
                not (content or (name == "id" and section)) or _PARTS.union(marks).issuperset(parts)):
            return True
    return False


def _name(tag: str) -> str:
    return tag if tag in _KNOWN or not tag else "other"


class _Blocks(HTMLParser):
    """Collects a page's blocks: text, words by element, tags, and the number of the labelled content they are in.

    Articles have positive numbers, other content negative ones, and 0 is none.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, Counter, Counter, int]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.found, self.contents = False, 0
        self._new()

    def _new(self) -> None:
        self.text: list[str] = []
        self.words: Counter = Counter()
        self.tags: Counter = Counter()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.words, self.tags, self.open[-1][2] if self.open else 0))
            self._new()
        else:
            self.text = []

    def _close(self, kind: str) -> None:
        """Close an open element whose end tag may be left out."""
        same, ends = _END_SAME[kind]
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in same:
                del self.open[i:]
            elif self.open[i][0] not in ends:
                continue
            return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self._end_block()
        if tag in _END_P:
            self._close("p")
        if tag in _END_SAME and tag != "p":
            self._close(tag)
        if tag == "body":
            self.open = []
        left_out, content = self.open[-1][1:] if self.open else (False, 0)
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID:
            self.tags[_name(tag)] += not left_out
            return
        labels = [(name, [part for part in _SEPARATOR.split(label) if part]) for name, value in attrs
                  if name in ("class", "id", "role") for label in (value or "").lower().split()]
        hidden = any(name == "hidden" for name, _ in attrs)
        if tag in _CONTENT and not self.found:
            # The page's own content counts even in a wrapper with a misleading name.
            left_out, self.found = False, True
        # A header inside an article holds its title.
        left_out = (left_out or tag in _LEFT_OUT or hidden or (tag == "header" and not content)
                    or (tag not in ("html", "body", "main") and _is_marked(tag, labels, bool(content) or tag in _CONTENT)))
        self.tags[_name(tag)] += not left_out
        if tag == "article" and content <= 0:
            self.contents += 1
            content = self.contents
        elif not content and (tag in _CONTENT or any("main" in parts and _ABOUT.isdisjoint(parts) for _, parts in labels)):
            self.contents += 1
            content = -self.contents
        self.open.append((tag, left_out, 0 if left_out else content))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.text.append(data)
        inside = next((t for t, _, _ in reversed(self.open) if t == "a" or t not in _INLINE), "")
        self.words[_name(inside)] += len(data.split())


def page_blocks(html: str) -> list[tuple[str, Counter, Counter, int]]:
    """The blocks of a page in order, without those in elements that are left out."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def main_text(html: str, words: dict[str, float], tags: dict[str, float]) -> str:
    """The run of blocks with the highest score, one block per line.

    A run that ends inside an article, or other labelled content, goes on to its
    border, so that links at its beginning or end stay.
    """
    blocks = page_blocks(html)
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, (_, by_element, by_tag, _) in enumerate(blocks):
        if total <= 0:
            total, start = 0.0, i
        total += sum(n * words.get(e, LINK_WORD if e == "a" else WORD) for e, n in by_element.items())
        total += sum(n * tags.get(t, TAG) for t, n in by_tag.items())
        if total > best:
            best, found = total, (start, i + 1)
    start, end = found
    while 0 < start < end and blocks[start][3] and blocks[start - 1][3] == blocks[start][3]:
        start -= 1
    while start < end < len(blocks) and blocks[end][3] and blocks[end][3] == blocks[end - 1][3]:
        end += 1
    return "\n".join(text for text, _, _, _ in blocks[start:end])


def fit_weights(pages: DataFrame, html: str = "html") -> tuple[dict[str, float], dict[str, float]]:
    """Weights of words by element and of tags, from all pages that label their content.

    Each is the log odds of standing inside the labelled content; a word's
    weight is not below that of an unknown link word, and a tag's not above 0.
    Counts are added up by Spark, one row per element of HTML and one for all
    names that authors made up.
    """
    ship_package(pages.sparkSession)
    schema = "kind string, name string, inside long, outside long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                blocks = page_blocks(page.as_py() or "")
                if any(content for *_, content in blocks):
                    for _, words, tags, content in blocks:
                        for kind, counts in (("word", words), ("tag", tags)):
                            for name, n in counts.items():
                                seen[kind, name, bool(content)] += n
        names = sorted({key[:2] for key in seen})
        yield pa.RecordBatch.from_pydict({
            "kind": pa.array([k for k, _ in names], pa.string()), "name": pa.array([n for _, n in names], pa.string()),
            "inside": pa.array([seen[k, n, True] for k, n in names], pa.int64()),
            "outside": pa.array([seen[k, n, False] for k, n in names], pa.int64())})

    totals = (pages.select(html).mapInArrow(count, schema).groupBy("kind", "name")
              .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    weights: dict[str, dict[str, float]] = {"word": {}, "tag": {}}
    for r in totals:
        prior = TAG if r["kind"] == "tag" else LINK_WORD if r["name"] == "a" else WORD
        odds = math.log((r["inside"] + PRIOR * math.exp(prior)) / (r["outside"] + PRIOR))
        weights[r["kind"]][r["name"]] = min(0.0, odds) if r["kind"] == "tag" else max(LINK_WORD, min(3.0, odds))
    return weights["word"], weights["tag"]


def extract_main_text(pages: DataFrame, html: str = "html") -> Column:
    """The main text of an HTML column: blocks joined by line feeds, empty if there is none or for NULL."""
    ship_package(pages.sparkSession)
    words, tags = fit_weights(pages, html)

    def run(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", words, tags) for page in column], pa.string())

    return F.arrow_udf(run, "string")(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    texts = pages.select("page_id", "url", extract_main_text(pages).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
