"""Secrets in texts: known forms, and strings too random to be words.

Known forms are assignments such as ``token = "..."``, access keys and long
hexadecimal strings. Other long strings are judged by the Shannon entropy of a
sliding window: when it moves on by one character only two counts change, so
each step updates the sum by two differences. What an allow-list knows as
harmless (UUIDs, placeholders, repeated or alphabetical fillers) is left out;
the rest of a string with such a piece in it is judged like any other.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facetspark.llm.staging import staged

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA)([A-Z0-9]{16,})"
HEX = r"()([0-9a-f]{24,})"
RANDOM = r"()([A-Za-z0-9+/_-]{20,}={0,2})"
#: Kinds of spans in the order in which ties are listed.
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "entropy": RANDOM}
#: Every kind of span needs a long run of such characters, or a value after a separator.
LONG_RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"
SEPARATED = r"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{6}"""
LEAST_VALUE = 6
WINDOW = 20
#: Bits a character that a window of hexadecimal digits, or of other characters, must reach.
LEAST_HEX_BITS, LEAST_BITS = 3.0, 3.7
UUID = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
#: Harmless pieces; what stands around them is judged by itself.
FILLER = (
    r"(?i)wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY|example|sample|dummy|placeholder|changeme|your[-_]|(.)\1{5,}"
    r"|abcdefghi?j?k?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?|0?123456789?0?"
)
#: Long strings are searched in chunks that overlap, so that each window is whole in one of them.
CHUNK = 100
#: How much n * log2(n) grows when a character's count n in the window grows by one.
GROWTH = [(n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0) for n in range(WINDOW)]


def _chunks(text: Column) -> Column:
    """``text`` in pieces of ``CHUNK`` characters, each followed by the first ones of the next piece."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    pairs = F.arrays_zip(pieces.alias("own"), F.slice(pieces, F.lit(2), F.length(text)).alias("next"))
    return F.transform(pairs, lambda p: F.concat(p["own"], F.coalesce(F.left(p["next"], F.lit(WINDOW - 1)), F.lit(""))))


def _least_sum(text: Column) -> Column:
    """The smallest sum of n * log2(n) over the character counts n of any window; null for texts shorter than one."""

    def step(so_far: Column, i: Column) -> Column:
        kept = F.substr(text, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i - 1, F.lit(WINDOW - 1)))
        growth = lambda char: F.get(F.array(*map(F.lit, GROWTH)), F.length(kept) - F.length(F.replace(kept, char, F.lit(""))))
        came = so_far["sum"] + growth(F.substr(text, i, F.lit(1)))
        # The character that leaves the window takes its share along.
        moved = F.when(i > WINDOW, came - growth(F.substr(text, i - WINDOW, F.lit(1)))).otherwise(came)
        bound = F.transform(F.array(moved), lambda now: F.struct(now.alias("sum"), F.when(i >= WINDOW, F.least(so_far["least"], now)).alias("least")))
        return bound[0]

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step)["least"]


def reaches_entropy(text: Column, bits: float) -> Column:
    """Whether any ``WINDOW`` neighbouring characters have a Shannon entropy of ``bits`` a character; stops at the first chunk that does."""
    most = WINDOW * (log2(WINDOW) - bits)
    return F.exists(_chunks(text), lambda chunk: F.when(F.length(chunk) >= WINDOW, _least_sum(chunk) <= most).otherwise(False))


def _unlike_words(piece: Column) -> Column:
    """Digits among letters, or letters that change case too often for joined words: runs of three small ones make up less than half."""
    rest = F.regexp_replace(piece, "[a-z]{3,}", "")
    mixed_case = rest.rlike("[a-z]") & rest.rlike("[A-Z]")
    return (piece.rlike("[0-9]") & piece.rlike("[A-Za-z]")) | (mixed_case & (2 * F.length(rest) > F.length(piece)))


def _matches(documents: DataFrame, kind: str) -> DataFrame:
    """Every match of a kind with its place: the texts between matches and the matches before it add up to its start."""
    pattern = F.lit(KINDS[kind])
    found = documents.where(F.col("text").rlike(KINDS[kind])).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(
            F.arrays_zip(
                F.transform(F.split("text", KINDS[kind], -1), F.length).alias("gap"),
                F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"),
                F.regexp_extract_all("text", pattern, F.lit(2)).alias("value"),
            )
        ).alias("pos", "m"),
    )
    found = found.select("doc_id", "text_hash", "pos", "m.gap", "m.found", "m.value").where("found is not null").distinct()
    before = Window.partitionBy("doc_id", "text_hash").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(before)
    return found.select("doc_id", "text_hash", F.lit(kind).alias("kind"), (end - F.length("found")).alias("start"), end.alias("end"), "found", "value")


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``kind``, ``start``, ``end``, ``found`` for every secret.

    Places count characters from 0, the end excluded. Matches of one kind never
    overlap; a string may be found as several kinds. Null and empty texts have
    no secrets; rows that repeat are searched once. Other columns are ignored.
    One pass over all texts finds those that can hold a secret at all; only
    these are searched for each kind.
    """
    docs = staged(documents.select("doc_id", "text").where(F.col("text").rlike(SEPARATED) | F.col("text").rlike(LONG_RUN)), "maybe-secrets")
    hits = _matches(docs, "assign").where(F.length("value") >= LEAST_VALUE)
    hits = hits.unionByName(_matches(docs, "access")).unionByName(_matches(docs, "hex"))
    odd = _matches(docs, "entropy").where(~F.col("value").rlike(UUID))
    pieces = F.filter(F.split("value", FILLER, -1), lambda piece: (F.length(piece) >= WINDOW) & _unlike_words(piece))
    odd = odd.withColumn("pieces", pieces).where(F.size("pieces") > 0)
    # The limit is a constant in each branch; as a column it would be worked out again for each chunk.
    is_random = lambda bits: F.exists("pieces", lambda piece: reaches_entropy(piece, bits))
    odd = odd.where(F.when(F.col("value").rlike("^[0-9a-f]+$"), is_random(LEAST_HEX_BITS)).otherwise(is_random(LEAST_BITS))).drop("pieces")
    return hits.unionByName(odd).drop("value")


def secret_report(documents: DataFrame) -> DataFrame:
    """For each row of ``documents``: its secrets by kind, and all ``spans`` as ``kind``, ``start``, ``end`` in text order."""
    order = F.array_position(F.array(*(F.lit(k) for k in KINDS)), F.col("kind"))
    count = lambda kind: F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
    found = staged(find_secrets(documents).drop("found"), "secrets").groupBy("doc_id", "text_hash")
    found = found.agg(*(count(k) for k in KINDS), F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans"))
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    return joined.select("doc_id", *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS), F.coalesce("spans", F.array()).alias("spans"))


def run_secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document: counts by kind, a digest of the known forms and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    report = secret_report(spark.read.parquet(f"{tables}/documents.parquet"))
    return report.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), "n_entropy")
