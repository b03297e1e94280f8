"""Mix sources to target weights, by a flow of words from documents to sources.

A document may belong to several sources. Documents with the same memberships
are summed up first, so the flow has one node for each membership pattern and
one for each source, however many documents there are. Words flow from
patterns to the sources' targets; taking a pattern again costs more each time,
so nothing is repeated while fresh words are left. The flow then says how often
each pattern is taken whole, and how many words of it once more. For these its
documents are taken in a seeded order, passing over those longer than what is
still missing; the document that best fills the last gap comes on top.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facetspark.llm.staging import staged

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
_FIRST, _LAST = -(1 << 63), (1 << 63) - 1
#: Places that differ only in so many low bits are summed up together.
_BIN_BITS = 52
_STEP = "struct<first: long, last: long, most: double>"


def targets_by_weight(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Share the sum of all sizes by weight; no source gets over ``most`` times its size, and the others share the excess."""
    targets: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), dict(weights)
    while free:
        unit = left / sum(free.values())
        full = [s for s, w in free.items() if unit * w > most * sizes[s]]
        if not full:
            return targets | {s: unit * w for s, w in free.items()}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
            del free[s]
    return targets


def flow(patterns: dict[str, tuple[int, list]], targets: dict[str | None, float], most: int = MOST_REPEATS) -> dict[str, float]:
    """Words to take of each pattern (its size and its sources) at the least cost of repetition.

    The k-th time that a pattern is taken costs k a word. Cheapest paths first:
    all paths at cost 1 are used up, then those at cost 2, and so on; a path may
    reroute what an earlier one sent.
    """
    sent = {(p, s): 0.0 for p, (_, sources) in patterns.items() for s in sources if s in targets}
    of_pattern: dict[str, list] = {p: [s for s in dict.fromkeys(sources) if s in targets] for p, (_, sources) in patterns.items()}
    of_source: dict[str | None, list[str]] = {s: [] for s in targets}
    for p, s in sent:
        of_source[s].append(p)
    need = {s: float(round(t)) for s, t in targets.items()}
    taken = dict.fromkeys(patterns, 0.0)
    for repeat in range(1, most + 1):
        for start, (size, _) in patterns.items():
            while (room := repeat * size - taken[start]) >= 1:
                came: dict[tuple, tuple | None] = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, x = node = queue.popleft()
                    if kind == "s" and need[x] >= 1:
                        end = node
                        break
                    nexts = [("s", s) for s in of_pattern[x]] if kind == "p" else [("p", p) for p in of_source[x] if sent[p, x] >= 1]
                    for y in nexts:
                        if y not in came:
                            came[y] = node
                            queue.append(y)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                steps = list(zip(path, path[1:], strict=False))
                amount = min([room, need[end[1]], *(sent[b[1], a[1]] for a, b in steps if a[0] == "s")])
                for a, b in steps:
                    if a[0] == "p":
                        sent[a[1], b[1]] += amount
                    else:
                        sent[b[1], a[1]] -= amount
                need[end[1]] -= amount
                taken[start] += amount
    return taken


def _sized(documents: DataFrame, sources: Column) -> DataFrame:
    """One small row for each document: its size in words, its memberships and its place in the seeded order."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = documents.select("doc_id", words.cast("long").alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources"))
    return staged(rows.withColumn("pattern", F.to_json(F.struct("sources"))), "sizes")


def _steps(placed: DataFrame, words: dict[str, float]) -> tuple[dict[str, list[tuple]], dict[str, float]]:
    """Which documents to take for so many ``words`` of each pattern, and the words that none of the others fits.

    Down the seeded order, a document is taken if it isn't longer than what is
    still missing. Each pass goes on until one doesn't fit any more; the places
    passed and the longest size allowed there say which documents it took.
    """
    steps: dict[str, list[tuple]] = {p: [] for p in words}
    gaps, start = dict(words), {p: _FIRST for p, n in words.items() if n >= 1}
    while start:
        state = placed.sparkSession.createDataFrame([(p, at, gaps[p]) for p, at in start.items()], "pattern string, start long, gap double")
        fits = placed.join(F.broadcast(state), "pattern").where("size > 0 and size <= gap and place >= start").withColumn("bin", F.shiftright("place", _BIN_BITS))
        by_bin = Window.partitionBy("pattern").orderBy("bin")
        bins = fits.groupBy("pattern", "bin").agg(F.sum("size").alias("in_bin"), F.first("gap").alias("most"))
        bins = bins.withColumn("upto", F.sum("in_bin").over(by_bin)).withColumn("before", F.col("upto") - F.col("in_bin"))
        full = {r["pattern"]: r for r in bins.groupBy("pattern").agg(F.max("upto").alias("all"), F.min(F.when(F.col("upto") > F.col("most"), F.struct("bin", "before"))).alias("edge")).collect()}
        edges = [(p, r["edge"]["bin"], r["edge"]["before"]) for p, r in full.items() if r["edge"]]
        stops = {}
        if edges:
            edge = placed.sparkSession.createDataFrame(edges, "pattern string, bin long, before long")
            upto = F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("place"))
            at_edge = fits.join(F.broadcast(edge), ["pattern", "bin"]).withColumn("upto", upto)
            stop = at_edge.groupBy("pattern").agg(F.min(F.when(F.col("upto") > F.col("gap"), F.col("place"))).alias("stop"), F.max(F.when(F.col("upto") <= F.col("gap"), F.col("upto"))).alias("got"), F.first("before").alias("before"))
            stops = {r["pattern"]: (r["stop"], r["before"] if r["got"] is None else r["got"]) for r in stop.collect()}
        following = {}
        for p, r in full.items():
            stop, got = stops.get(p, (_LAST + 1, r["all"]))
            if got:
                steps[p].append((start[p], stop - 1, gaps[p]))
                gaps[p] -= got
            if stop < _LAST and gaps[p] >= 1:
                following[p] = stop + 1
        start = following
    return steps, gaps


def _taken(sized: DataFrame, weights: tuple[float, ...], seed: int) -> tuple[DataFrame, DataFrame]:
    """``sized`` with the words ``taken`` of each document, and the sources with their targets."""
    spark = sized.sparkSession
    patterns = {r["pattern"]: (r["size"], r["sources"]) for r in sized.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).collect()}
    sizes: dict[str | None, int] = {}
    for size, sources in patterns.values():
        for s in sources:
            sizes[s] = sizes.get(s, 0) + size
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    total = sum(size for size, _ in patterns.values())
    share = targets_by_weight(sizes, {s: weights[k % len(weights)] for k, s in enumerate(ordered)})
    scale = total / sum(sizes.values()) if total else 1.0
    targets = {s: t * scale for s, t in share.items()}
    taken = flow(patterns, targets)

    whole = {p: int(taken[p] // size) if size else 0 for p, (size, _) in patterns.items()}
    placed = sized.withColumn("place", F.xxhash64(F.lit(seed), "doc_id"))
    steps, gaps = _steps(placed, {p: taken[p] % size if size else 0.0 for p, (size, _) in patterns.items()})
    plan = spark.createDataFrame([(p, whole[p], steps[p], gaps[p]) for p in patterns], f"pattern string, whole int, steps array<{_STEP}>, gap double")
    again = F.exists("steps", lambda s: F.col("place").between(s["first"], s["last"]) & (F.col("size") <= s["most"]))
    rows = staged(placed.join(F.broadcast(plan), "pattern").withColumn("again", again).drop("steps"), "chosen")

    off = F.abs(F.col("size") - F.col("gap"))
    fill = rows.where("not again").where(off < F.col("gap")).groupBy("pattern").agg(F.min_by("doc_id", F.struct(off, "doc_id")).alias("fill_id"))
    again = F.col("again") | F.coalesce(F.col("doc_id") == F.col("fill_id"), F.lit(False))
    rows = rows.join(F.broadcast(fill), "pattern", "left").select("doc_id", "size", "sources", (F.col("size") * (F.col("whole") + again.cast("int"))).alias("taken"))
    return rows, spark.createDataFrame([(s, sizes[s], targets[s]) for s in ordered], "source string, source_size long, target double")


def mix_sources(documents: DataFrame, sources: Column | None = None, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """``doc_id``, ``size``, ``sources`` and the words ``taken`` of each document.

    ``sources`` is an array of the sources that a document belongs to, by
    default its ``source`` alone; null is a source like others and comes last.
    ``weights`` go to the sources in code point order, again and again. The mix
    holds as many words as the documents; no source and no document is taken
    over three times. A null or blank text has size 0. Reruns agree. The driver
    holds a number for each source and each pattern of memberships, no more.
    """
    return _taken(_sized(documents, F.array("source") if sources is None else sources), weights, seed)[0]


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, with the number of times ``copies`` that each one is in it."""
    taken = mix_sources(documents).where("taken > 0").select("doc_id", (F.col("taken") / F.col("size")).cast("int").alias("n"))
    rows = documents.drop("copies").select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    return rows.join(taken.distinct(), F.col("id") == F.col("doc_id")).select("row.*", F.col("n").alias("copies"))


def run_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes of it."""
    rows, sources = _taken(_sized(spark.read.parquet(f"{tables}/documents.parquet"), F.array("source")), WEIGHTS, 7)
    return rows.join(F.broadcast(sources), F.col("sources")[0].eqNullSafe(F.col("source"))).select("doc_id", "size", "source_size", "target", "taken")
