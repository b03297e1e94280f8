"""Alternatives for products that are out of stock.

The best alternatives share the most terms. Comparing every out-of-stock
product with every candidate of its category would grow with the category's
square. Instead each candidate is listed under every combination of its terms,
and a combination keeps its five lowest ids. An out-of-stock product looks up
the combinations of its own terms. That misses nothing: of the products that
share exactly some terms with it, a sixth or later one under that combination
has five before it with lower ids that share at least as much.

The number of combinations doubles with each term, so products with more than
``COMBINED_TERMS`` terms are compared directly; there are few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetspark.functions import is_placeholder
from facetspark.operators.detail import primary_category
from facetspark.operators.search import top_level
from facetspark.operators.skew import salted_join
from facetspark.storage import shared_dir

BEST = 5
COMBINED_TERMS = 10


def _combinations(terms: str) -> Column:
    """Every subset of a sorted array, the empty one included."""
    empty = F.array(F.array().cast("array<bigint>"))
    return F.aggregate(terms, empty, lambda found, t: F.concat(found, F.transform(found, lambda s: F.array_append(s, t))))


def _first(rows: DataFrame, keys: list[str], *order: Column | str) -> DataFrame:
    """The first ``BEST`` rows of each group; tasks drop the others before they send any."""
    return rows.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("position") <= BEST)


def _compared(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """All pairs within a category, with the number of terms that both have."""
    theirs = offered.select("category_id", F.col("id").alias("substitute_id"), F.col("terms").alias("their_terms"))
    pairs = wanted.select("category_id", "id", "terms")
    joined = salted_join(theirs, pairs, ["category_id"], "substitute_id")
    return joined.select("id", "substitute_id", F.size(F.array_intersect("terms", "their_terms")).alias("shared"))


def find_substitutes(products: DataFrame, terms: DataFrame, links: DataFrame, combined_terms: int = COMBINED_TERMS) -> DataFrame:
    """(product_id, position, substitute_id, shared): the best five in-stock products per out-of-stock one.

    Candidates have the same primary category. Those that share the most terms
    come first, ties by lower id; placeholders such as N/A don't count.
    """
    shared_dir(products.sparkSession)
    real = terms.where(~is_placeholder("name")).select(F.col("id").alias("taxonomy_id"))
    linked = links.join(real, "taxonomy_id").groupBy(F.col("product_id").alias("id")).agg(F.collect_set("taxonomy_id").alias("linked"))
    placed = primary_category(products, terms, links).where(F.col("category_id").isNotNull()).select("id", "category_id")
    stocked = top_level(products).select("id", "stock_status").join(placed, "id").join(linked, "id", "left")
    # All of a category's products have its own term, which counts for each pair unless it is a placeholder.
    own = F.coalesce(F.array_contains("linked", F.col("category_id")), F.lit(False)).cast("int")
    others = F.array_sort(F.array_remove(F.coalesce("linked", F.array().cast("array<bigint>")), F.col("category_id")))
    stocked = stocked.select("id", "stock_status", "category_id", own.alias("own"), others.alias("terms")).checkpoint()
    wanted, offered = (stocked.where(F.col("stock_status") == s) for s in ("out_of_stock", "in_stock"))

    few = F.size("terms") <= combined_terms
    listed = offered.where(few).select("category_id", F.col("id").alias("substitute_id"), F.explode(_combinations("terms")).alias("combination"))
    listed = _first(listed, ["category_id", "combination"], "substitute_id").drop("position")
    asked = wanted.where(few).select("id", "category_id", F.explode(_combinations("terms")).alias("combination"))
    found = asked.join(listed, ["category_id", "combination"]).select("id", "substitute_id", F.size("combination").alias("shared"))
    found = found.unionByName(_compared(wanted.where(~few), offered)).unionByName(_compared(wanted.where(few), offered.where(~few)))

    best = _first(found.groupBy("id", "substitute_id").agg(F.max("shared").alias("shared")), ["id"], F.desc("shared"), "substitute_id")
    return best.join(wanted.select("id", "own"), "id").select(
        F.col("id").alias("product_id"), "position", "substitute_id", (F.col("shared") + F.col("own")).cast("long").alias("shared")
    )
