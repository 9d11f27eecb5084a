"""URL filtering by host rules and a weighted vocabulary.

Rules name a host, with all its subdomains, and the start of a path; the
longest rule that fits a URL decides.  All other URLs are judged by the terms
in them.  One automaton finds all terms in a single pass; a term counts only
where no letter or digit touches it, and once per URL.  A strict term weighs
as much as a rejection needs, a soft term half of it.  A plural next to its singular does not count again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikistow.session import ship_package

REJECT_AT = 1.0
#: Terms by category, with their plurals.  Strict ones hardly occur in other URLs.
STRICT = {
    "adult": "adult adults escort escorts hentai porn porno pornos pornography sex xxx",
    "gambling": "casino casinos sportsbook sportsbooks",
    "medicines": "cialis levitra viagra",
    "advertising": "adclick adclicks adserver adservers adserving popunder popunders",
    "tracking": "adtracker adtrackers adtracking clicktracker clicktrackers clicktracking spyware",
}
SOFT = {
    "adult": "cam cams dating hot nude nudes",
    "gambling": "bet bets betting gamble gambling jackpot jackpots lotteries lottery poker roulette slot slots win wins",
    "medicines": "pill pills",
    "offers": "cheap free loan loans payday",
    "spam": "farm farms spam spammer spammers spamming warez",
    "advertising": "ad ads advert adverts advertisement advertisements advertiser advertisers advertising",
    "tracking": "track tracker trackers tracking",
}
VOCABULARY = {term: weight for kinds, weight in ((SOFT, REJECT_AT / 2), (STRICT, REJECT_AT))
              for terms in kinds.values() for term in terms.split()}
#: (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty if it is NULL or has no ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, or NULL."""
    ranked = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule"))) for v, h, p in ranked]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict: string, rule: string>")


def term_weight(df: DataFrame, url: str, vocabulary: Mapping[str, float] = VOCABULARY) -> Column:
    """The total weight of the distinct vocabulary terms in a URL column (0 for NULL)."""
    ship_package(df.sparkSession)
    terms = {term.lower(): weight for term, weight in vocabulary.items() if term}

    def run(urls: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def weight(url: str) -> float:
            hits = {term for end, term in automaton.iter(url)
                    if not url[end + 1:end + 2].isalnum() and not url[max(0, end - len(term)):end - len(term) + 1].isalnum()}
            return sum(terms[h] for h in hits if not (h[-1] == "s" and h[:-1] in hits))

        return pa.array([weight((u.as_py() or "").lower()) if terms else 0.0 for u in urls], pa.float64())

    return F.arrow_udf(run, "double")(url)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES,
               vocabulary: Mapping[str, float] = VOCABULARY) -> DataFrame:
    """``page_id, host, path, rule, verdict, weight`` for every row of ``pages``."""
    host, path = split_url("url")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"),
                          term_weight(pages, "url", vocabulary).alias("weight"))
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("weight") >= REJECT_AT, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", own).alias("verdict"), "weight")
