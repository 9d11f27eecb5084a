"""Document quality by weak supervision.

Several simple rules look at each text; each votes against it or abstains.  No
rule decides alone: expectation maximisation over the votes of all documents
estimates how often each rule votes on good and on bad documents, and a
document's votes then give its posterior probability of being good.  All work
on rows uses built-in Spark functions; only the number of documents per vote
pattern (at most 2 ** number of rules) reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikistow.session import stage

_SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more, the first included."""
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(ranked: Column) -> Column:
            def repeated(one: Column, i: Column) -> Column:
                same = [F.coalesce(F.get(ranked, i + step)["h"] == one["h"], F.lit(False)) for step in (-1, 1)]
                return same[0] | same[1]
            return F.sort_array(F.transform(F.filter(ranked, repeated), lambda one: one["i"]))

        def total(starts: Column) -> Column:
            steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(
                F.get(starts, i + 1) - at, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return _let(_let(ranked, positions), total)

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    def windows(each: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(each) - WINDOW + 1),
                           lambda at: F.xxhash64(F.slice(each, at, WINDOW)))

    return F.when(F.size(words) > WINDOW, _let(_let(F.transform(words, lambda w: F.xxhash64(w)), windows), counted)
                  ).otherwise(0)


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules read, as columns ``_q.*`` of one struct ``_q``.

    NULL counts as the empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.regexp_replace(line, _SPACES, "")) > 0)

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.regexp_replace(whole, _SPACES, "")),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
            "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")),
            "n_letters": F.length(F.regexp_replace(whole, r"\P{L}+", "")),
            "n_plain": F.regexp_count(whole, F.lit(r"(?<![^\x20\x09-\x0D])\p{L}[\p{L}'-]*[.,;:!?]?(?![^\x20\x09-\x0D])")),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])

    return documents.withColumn("_q", _let(words, lambda w: _let(lines, lambda li: measure(w, li))))


def rule_votes(q: str = "_q") -> dict[str, Column]:
    """Each rule's vote from the measures: true where it finds its defect, else false.

    All rules abstain (false) on a text without words.
    """
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{q}.{part}"), F.col(f"{q}.{whole}")), F.lit(0.0))

    size = share("word_chars", "n_words")
    defects = {
        "length": F.col(f"{q}.n_words") < MIN_WORDS,
        "word_size": (size < 2) | (size > 15),
        "symbols": share("n_symbols", "n_words") > 0.1,
        "capitals": share("n_capitals", "n_letters") > 0.5,
        "same_lines": share("n_dup_lines", "n_lines") > 0.3,
        "repeats": share("n_repeat_words", "n_words") > 0.3,
        "plain_words": share("n_plain", "n_words") < 0.6,
    }
    return {name: (F.col(f"{q}.n_words") > 0) & test for name, test in defects.items()}


def fit_rules(patterns: list[tuple[tuple[bool, ...], int]], rounds: int = 200) -> tuple[float, list[tuple[float, float]]]:
    """Estimate the rules' accuracies from the number of documents per vote pattern.

    Returns the log odds of a good document before any vote and, per rule, what
    a vote and an abstention add to them.  A vote never speaks for a text and an
    abstention never against it, so the two classes cannot change places.
    """
    good = [0.02 if any(votes) else 0.98 for votes, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(rounds):
        n_good = sum(g * n for g, (_, n) in zip(good, patterns))
        n_bad = sum(n for _, n in patterns) - n_good
        prior, weights = math.log((n_good + 1) / (n_bad + 1)), []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            cast = sum(n for votes, n in patterns if votes[rule])
            on_good = sum(g * n for g, (votes, n) in zip(good, patterns) if votes[rule])
            p, q = (on_good + 0.5) / (n_good + 1), (cast - on_good + 0.5) / (n_bad + 1)
            weights.append((min(0.0, math.log(p / q)), max(0.0, math.log((1 - p) / (1 - q)))))
        odds = [prior + sum(w[0] if v else w[1] for v, w in zip(votes, weights)) for votes, _ in patterns]
        new = [1 / (1 + math.exp(-x)) for x in odds]
        moved = max((abs(a - b) for a, b in zip(new, good)), default=0)
        good = new
        if moved < 1e-9:
            break
    return prior, weights


def judge_quality(documents: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``_q`` (the measures) and ``_good``, the posterior probability that the text is good.

    The measures and votes are taken in one pass over the texts and staged,
    with all other columns of ``documents`` and, if asked for, the text itself.
    """
    votes = rule_votes()
    measured = text_measures(documents, text)
    measured = measured if keep_text else measured.drop(text)
    voted = stage(measured.withColumns({f"_vote_{name}": vote for name, vote in votes.items()}), "quality-votes")
    names = [f"_vote_{name}" for name in votes]
    patterns = [(tuple(r[n] for n in names), r["count"]) for r in voted.groupBy(*names).count().collect()]
    prior, weights = fit_rules(patterns)
    odds = reduce(lambda a, b: a + b, [F.when(F.col(n), w[0]).otherwise(w[1]) for n, w in zip(names, weights)],
                  F.lit(prior))
    return voted.withColumn("_good", 1 / (1 + F.exp(-odds))).drop(*names)


def base_failed(q: str = "_q") -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((F.col(f"{q}.n_words") < MIN_WORDS)
            | (100 * F.col(f"{q}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{q}.n_words")))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the base rules and are more likely good than bad."""
    judged = judge_quality(documents, keep_text=True)
    return judged.where(~base_failed() & (F.col("_good") >= 0.5)).select(*documents.columns)


def quality_report(documents: DataFrame) -> DataFrame:
    """Measures and verdict of every document: one row per input row, whatever its ``doc_id``."""
    judged = judge_quality(documents.select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"_q.{c}").alias(c) for c in counts],
                         base_failed().alias("base_failed"),
                         (~base_failed() & (F.col("_good") >= 0.5)).alias("kept"), F.col("_good").alias("good"))
