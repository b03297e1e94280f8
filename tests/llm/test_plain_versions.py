"""Whole reports over some hundred documents, made up for these tests, against plain versions that compare everything."""

import hashlib
import random
import re

import pytest

from facetspark.llm.decontaminate import run_decontaminate
from facetspark.llm.near_duplicates import run_near_duplicates
from facetspark.llm.repeated_lines import run_repeated_lines
from facetspark.llm.secret_scan import run_secret_scan
from facetspark.llm.source_mix import run_source_mix

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_documents() -> dict[int, str | None]:
    """Prose of few words with copies, altered copies, common lines, benchmark passages and invented secrets."""
    made = random.Random(11)
    prose = lambda n: " ".join(made.choices([f"w{i}" for i in range(400)], k=n))
    common = ["This line stands in many of the documents.", "  Another COMMON line of some length\t", "short"]
    texts: dict[int, str | None] = {}
    for i in range(0, 600, 2):
        kind = made.randrange(8)
        base = texts[made.choice(list(texts))] if texts else None
        if kind == 0 and base:
            words = base.split(" ")
            for _ in range(made.choice([0, 1, 3, 8])):
                words[made.randrange(len(words))] = "changed"
            texts[i] = " ".join(words).upper() if made.random() < 0.3 else " ".join(words)
        elif kind == 1:
            texts[i] = made.choice([None, "", " \n ", "One two", "one  TWO", "É one two three", prose(6)])
        elif kind == 2:
            texts[i] = "\n".join([prose(12), made.choice(common), prose(9), made.choice(common).upper(), ""])
        elif kind == 3:
            texts[i] = f"{prose(30)} {' '.join(ITEMS[made.choice(sorted(ITEMS))].split()[: made.choice([5, 13, 30])])}, {prose(20)}"
        elif kind == 4:
            value = "".join(made.choices("abcdef0123456789", k=made.choice([5, 6, 23, 24, 40])))
            texts[i] = f"é {made.choice(['Password', 'api_key', 'token'])}\"= '{value} x AKIA{value.upper()}QQQQQQQQQQQQQQ|{prose(5)} {value}"
        elif kind == 5:
            texts[i] = " ".join([prose(7)] * made.choice([1, 2, 3])) + " " + prose(20) + "\n# $\n# $\n"
        else:
            texts[i] = prose(made.choice([9, 10, 40, 150]))
    return texts


ITEMS = {f"b{i}": " ".join(random.Random(i).choices([f"W{k}" for k in range(90)], k=n)) for i, n in enumerate([40, 25, 13, 12, 2, 60])}
TEXTS = made_documents()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i % 14 == 0 else "en", (None, "a", "b", "c")[i // 2 % 4]) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*ITEMS.items(), ("none", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def rows(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_secrets(spark, tables):
    forms = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    expected = {}
    for i, text in TEXTS.items():
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (form, good)) in enumerate(forms.items()) for m in re.finditer(form, text or "") if good(m)]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        expected[i] = (*(sum(s[3] == kind for s in spans) for kind in forms), digest(joined))
    assert sum(n for n, *_ in expected.values()) > 10
    assert rows(run_secret_scan(spark, tables), "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_near_duplicates(spark, tables):
    sets = {}
    for i, text in TEXTS.items():
        words = WORD.findall(lowered(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    assert len(set(component.values())) < len(component) - 10
    assert rows(run_near_duplicates(spark, tables), "n_shingles", "component_id", "kept") == {i: (len(sets[i]), c, i == c) for i, c in component.items()}


def test_repeated_lines(spark, tables):
    holders: dict[str, set[int]] = {}
    keys = {i: [lowered(line.strip(SPACE)) for line in (text or "").split("\n")] for i, text in TEXTS.items()}
    for i, own in keys.items():
        for key in own:
            holders.setdefault(key, set()).add(i)
    expected = {}
    for i, text in TEXTS.items():
        lines = (text or "").split("\n")
        stay = [line for line, key in zip(lines, keys[i], strict=True) if len(key) < 20 or len(holders[key]) < 3 or i == max(holders[key])]
        expected[i] = (len(lines), len(lines) - len(stay), digest("\n".join(stay)))
    assert rows(run_repeated_lines(spark, tables), "n_lines", "n_dropped", "kept_sha256") == expected


def test_decontamination(spark, tables):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))
    windows = {item: {tuple(w[k : k + 13]) for k in range(max(1, len(w) - 12))} for item, text in ITEMS.items() if (w := split(text))}
    expected = {}
    for i, text in TEXTS.items():
        words, hit, items = split(text), set(), set()
        for item, own in windows.items():
            n = len(next(iter(own)))
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in own:
                    hit |= set(range(k, k + n))
                    items.add(item)
        expected[i] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(words))
    assert sum(x[4] for x in expected.values()) > 5
    assert rows(run_decontaminate(spark, tables), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_source_mix(spark, tables):
    sizes = {i: len(WORD.findall(t or "")) for i, t in TEXTS.items()}
    of_source = {s: sum(n for i, n in sizes.items() if i // 2 % 4 == s) for s in range(4)}
    weights = {1: 5, 2: 2, 3: 1, 0: 5}
    got = rows(run_source_mix(spark, tables), "size", "source_size", "target", "taken")
    taken = dict.fromkeys(of_source, 0)
    for i, (size, source_size, target, words) in got.items():
        s = i // 2 % 4
        assert (size, source_size) == (sizes[i], of_source[s]) and target == pytest.approx(sum(sizes.values()) * weights[s] / 13)
        assert 0 <= words <= 3 * size
        taken[s] += words
    assert taken == {s: pytest.approx(sum(sizes.values()) * w / 13, rel=0.02) for s, w in weights.items()}
