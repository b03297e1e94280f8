"""Judge web addresses before their pages are read.

Site rules come first: the longest one that fits decides. All other addresses
are searched for a vocabulary of spam, gambling and adult terms. An
Aho-Corasick automaton finds all terms in one pass, and a hit counts only as a
word of its own, so "essex" is clean. One strict term is enough to block an
address; soft terms are harmless alone, so it takes two different ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

STRICT = (
    "porn porno xxx hentai milf nsfw camgirl camgirls escort escorts hookup hookups "
    "casino casinos poker slots roulette jackpot sportsbook betting "
    "viagra cialis levitra tramadol xanax "
    "spam phishing malware warez keygen torrent torrents"
).split()
SOFT = (
    "adult sex sexy nude naked cam cams dating girls "
    "bet bets win winner bonus lottery gamble odds "
    "cheap pills pharmacy drugs meds pill discount "
    "free deal deals offer offers promo coupon coupons loan loans credit cash crypto "
    "ads adserver track tracker tracking click clicks popup redirect affiliate farm hack cracked serial"
).split()
SOFT_TO_BLOCK = 2
#: Verdicts on sites: a host with its subdomains, and where a path starts.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def terms_in(text: str, automaton: ahocorasick.Automaton) -> list[str]:
    """The distinct terms that stand in ``text`` with no letter right before or after them, sorted."""
    found = set()
    for end, term in automaton.iter(text):
        start = end - len(term) + 1
        if not (text[start - 1 : start].isalpha() or text[end + 1 : end + 2].isalpha()):
            found.add(term)
    return sorted(found)


def _terms(text: Column, vocabulary: list[str]) -> Column:
    @pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in vocabulary:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for texts in batches:
            yield pd.Series([terms_in(unquote(t).lower(), automaton) for t in texts], dtype=object)

    return find(text) if vocabulary else F.array().cast("array<string>")


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, strict: list[str] = STRICT, soft: list[str] = SOFT) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``terms`` for each row of ``pages``.

    The host follows the first ``://``, A-Z in lower case; the path goes up to
    ``?`` or ``#``. Both are empty for a null ``url`` or one without ``://``.
    ``rules`` pair 'allow' or 'block' with a host and the start of a path; they
    hold for subdomains too. The longest fitting one decides, of equally long
    ones that with the longer host; ``rule`` is null where none fits. ``terms``
    are the words of the vocabularies in host and path, percent-encoded ones
    included; they decide where no rule does. Terms must be in lower case.
    """
    parts = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    lowered = F.translate(parts(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = pages.select("page_id", lowered.alias("host"), parts(2).alias("path"))
    found = split.withColumn("terms", _terms(F.concat("host", "path"), sorted({*strict, *soft})))
    ordered = sorted(rules, key=lambda r: (len(r[1]), r[1].find("/")), reverse=True)
    first = lambda k: F.coalesce(*(F.when(_fits(r[1]), F.lit(r[k])) for r in ordered), F.lit(None).cast("string"))
    is_strict = lambda t: t.isin(list(strict))
    bad = F.exists("terms", is_strict) | (F.size(F.filter("terms", lambda t: ~is_strict(t))) >= SOFT_TO_BLOCK)
    return found.select("page_id", "host", "path", first(1).alias("rule"), F.coalesce(first(0), F.when(bad, "block").otherwise("allow")).alias("verdict"), "terms")


def run_url_filter(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
