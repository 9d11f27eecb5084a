"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to secret-like names, cloud access keys and long
hexadecimal strings.  Further candidates are unbroken runs of key characters.
A window of ``WINDOW`` characters slides over each candidate, and the Shannon
entropy of the characters in it is kept up to date from their counts.  Windows
above the limit of the run's character class (hexadecimal, one case, letters and
digits, or base 64) are joined to a span.  The allow-list suppresses candidates
that are random only in looks, such as UUIDs and numbers.  Names and paths are
suppressed if their letters are paired and capitalised as in words.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikistow.session import ship_package

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: Bits of entropy per character from which a window counts as random, by class.
LIMITS = (
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    (re.compile(r"[a-z]+|[A-Z]+"), 3.3),
    (re.compile(r"[0-9A-Za-z]+"), 3.7),
    (re.compile(r"[0-9A-Za-z+/_=-]+"), 3.8),
)
#: Candidates that match one of these as a whole are no secrets.
ALLOWED = (
    r"[0-9=_+/-]+",
    r"(?:abcdefghijklmnopqrstuvwxyz|ABCDEFGHIJKLMNOPQRSTUVWXYZ|0123456789|[=_+/-])+",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
)
#: Candidates of this form are no secrets if their letters look like words.
_NAME = re.compile(r"[^0-9]+|(?:[A-Za-z]+|[0-9]{1,8})(?:[/_=+-]+(?:[A-Za-z]+|[0-9]{1,8}))+[/_=-]*|[A-Za-z]+[0-9]{1,4}")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: The letters that often follow each letter in words of European languages.
_FOLLOWERS = """abcdefghiklmnprstuvwxyz abcdeijlmnoprstuy acehiklmoqrstuyz abcdefgilmnoprstuvwy abcdefghiklmnopqrstuvwxyz
    aefilnorstuy aeghiklmnoprstuy aeilmnorstuwy abcdefghklmnopqrstuvxz aeou aeiklnorstuwy abcdefgiklmnoprstuvyz
    abeilmnopstuy abcdefghijklmnoqrstuvwyz abcdefghijklmnopqrstuvwxyz aefhilnoprstuy u abcdefghiklmnopqrstuvwyz
    acehiklmnopqrstuvwy abcefhilmorstuvwyz abcdefghiklmnoprstvxz aeior aehilnorsu aceipt adegilmnoprst aeilotuwz""".split()
_USUAL = frozenset(a + b for a, found in zip("abcdefghijklmnopqrstuvwxyz", _FOLLOWERS, strict=True) for b in found)
#: Unusual pairs and changes of case that a window of words has at most.
ODD_PAIRS, CASE_CHANGES = 3, 5

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: A character that enters a window is counted before the one that leaves it.
_PART = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known forms, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_spans(run: str) -> list[tuple[int, int]]:
    """The parts of a candidate whose windows are all above the entropy limit of its class."""
    limit = next(bits for form, bits in LIMITS if form.fullmatch(run))
    # Entropy is log2(WINDOW) - sum(n * log2(n)) / WINDOW over the counts n.
    most = (math.log2(WINDOW) - limit) * WINDOW
    counts: dict[str, int] = {}
    total, spans = 0.0, []
    for i, c in enumerate(run):
        n = counts.get(c, 0)
        total += _PART[n + 1] - _PART[n]
        counts[c] = n + 1
        if i >= WINDOW:
            old = run[i - WINDOW]
            n = counts[old]
            total += _PART[n - 1] - _PART[n]
            counts[old] = n - 1
        if i >= WINDOW - 1 and total <= most + 1e-9:
            start = i - WINDOW + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def looks_like_words(run: str) -> bool:
    """Whether no window has many unusual letter pairs, or many words that begin by a change of case alone."""
    odd, changes = [0] * len(run), [0] * len(run)
    for m in _WORD.finditer(run):
        word, at = m[0].lower(), m.start()
        changes[at] = at > 0 and run[at - 1].isalpha()
        for i in range(1, len(word)):
            odd[at + i] = word[i - 1:i + 1] not in _USUAL
    for marks, most in ((odd, ODD_PAIRS), (changes, CASE_CHANGES)):
        # The first letter of a window has no pair and no change within it.
        seen = sum(marks[1:WINDOW])
        if seen > most:
            return False
        for i in range(WINDOW, len(run)):
            seen += marks[i] - marks[i - WINDOW + 1]
            if seen > most:
                return False
    return True


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """All spans in order of start and kind; random ones inside a known form are left out."""
    known = known_secrets(text)
    found = list(known)
    # Both kinds of spans come by start, so one walk over the known ones finds how far they reach.
    passed = reach = 0
    for m in _CANDIDATE.finditer(text):
        if not allowed.fullmatch(m[0]) and not (_NAME.fullmatch(m[0]) and looks_like_words(m[0])):
            for a, b in random_spans(m[0]):
                a, b = a + m.start(), b + m.start()
                while passed < len(known) and known[passed][0] <= a:
                    reach = max(reach, known[passed][2])
                    passed += 1
                if b > reach:
                    found.append((a, 3, b))
    return sorted(found)


def secret_spans(df: DataFrame, text: str, allowed: Iterable[str] = ALLOWED) -> Column:
    """A column of all secrets in ``text``: array of ``kind``, ``start``, ``end`` (code points, end exclusive).

    NULL and empty texts have none.  ``allowed`` holds patterns of candidates to suppress
    besides names and paths.
    """
    ship_package(df.sparkSession)
    rules = "|".join(f"(?:{p})" for p in allowed) or r"(?!)"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(texts: pa.Array) -> pa.Array:
        allow = re.compile(rules)
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "", allow)]
                         for t in texts], kind)

    return F.arrow_udf(run, "array<struct<kind: string, start: int, end: int>>")(text)


def redact(text: str | Column, spans: str | Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are replaced together."""
    text = F.col(text) if isinstance(text, str) else text
    spans = F.col(spans) if isinstance(spans, str) else spans
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def add(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        fresh = span["start"] >= done["at"]
        return F.struct(F.when(fresh, F.concat(done["out"], before, F.lit(mask))).otherwise(done["out"]).alias("out"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(
        text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(documents: DataFrame) -> DataFrame:
    """Numbers, digest and positions of the secrets in every document."""
    found = documents.select("doc_id", secret_spans(documents, "text").alias("found"))
    counts = [_count(kind) for kind in KINDS]
    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *counts[:3], F.sha2(_joined(known).cast("binary"), 256).alias("base_sha256"),
                        _joined(F.col("found")).alias("spans"), counts[3])
