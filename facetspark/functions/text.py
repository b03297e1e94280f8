"""Text rules as Column expressions.

Most rules are plain JVM expressions. Two need Unicode tables the JVM's SQL
functions do not expose (canonical decomposition and HTML5 entity names), so
they run as Arrow-batched pandas UDFs: ``fold`` and ``clean``. Jobs apply them
to distinct values or once per stored row, never inside a per-request loop.
"""

from __future__ import annotations

import html
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Unicode white space: the characters with the White_Space property, which is
# what Java's (?U)\s matches and what the shop's trimming removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Names that facets hide once trimmed and lower-cased.
PLACEHOLDER_NAMES = ("n/a", "na", "n-a", "n\\a")


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only drops spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def fold_text(s: str | None) -> str | None:
    """Comparison key: decompose, drop accents, lower-case, drop trailing space."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", stripped).lower().rstrip(WHITE_SPACE)


def clean_text(s: str | None) -> str | None:
    """Trim Unicode white space, then decode HTML entities exactly once."""
    if s is None:
        return None
    return html.unescape(s.strip(WHITE_SPACE))


def _map_distinct(s: pd.Series, fn) -> pd.Series:
    """Apply ``fn`` once per distinct non-null value of the batch.

    The result is a plain object Series whatever the input's dtype, so Arrow
    can always convert it back.
    """
    memo: dict = {}
    out = []
    for v in s.tolist():
        if v is None or (isinstance(v, float) and v != v):
            out.append(None)
            continue
        if v not in memo:
            memo[v] = fn(v)
        out.append(memo[v])
    return pd.Series(out, index=s.index, dtype=object)


@pandas_udf(StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return _map_distinct(s, fold_text)


@pandas_udf(StringType())
def _clean_udf(s: pd.Series) -> pd.Series:
    return _map_distinct(s, clean_text)


def fold(c: Column | str) -> Column:
    """Folded key of a text column (null stays null)."""
    return _fold_udf(c)


def clean(c: Column | str) -> Column:
    """Trimmed, entity-decoded text (null stays null)."""
    return _clean_udf(c)


def slugify(c: Column | str) -> Column:
    """Lower-case, turn each run outside a-z0-9 into '-', strip edge dashes.

    Trimming is implied: edge white space becomes an edge dash and is dropped.
    """
    dashed = F.regexp_replace(F.lower(c), "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, "^-+|-+$", "")


def like_pattern(folded_search: Column) -> Column:
    """LIKE pattern ``%s%`` for folded search text s.

    ``%`` and ``_`` stay wildcards, a backslash keeps escaping ``%``, ``_`` and
    itself, and a backslash before anything else is dropped.
    """
    escaped = F.regexp_replace(folded_search, r"(\\[%_\\])|\\", "$1")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def is_placeholder(name: Column | str) -> Column:
    """True for names such as N/A that facets hide."""
    return F.lower(utrim(name)).isin(*PLACEHOLDER_NAMES)


def pretty_label(term_type: Column | str) -> Column:
    """Readable label of a term type: 'pa_color' -> 'Color'.

    Drops a leading 'pa_', splits on '_', '-' and white space, upper-cases the
    first letter of each piece and keeps the rest of it.
    """
    body = F.regexp_replace(term_type, "^pa_", "")
    pieces = F.filter(F.split(body, r"(?U)[_\-\s]+"), lambda p: p != "")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, " ")
