"""Raw REST responses of the product endpoint: typed records, profiles and samples.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON value
types, so rules such as "a name that is not a JSON string counts as ''" are
exact. A page is usable when its status is 200 and its body is a JSON array;
a retried page counts once, by its latest usable fetch.

Of a key that repeats within an object the last one counts. Spark decides that
by a setting when a query runs, so reading pages turns
``spark.sql.variant.allowDuplicateKeys`` on for the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from facetspark.operators.ordering import with_positions
from facetspark.schemas import META_ENTRY, PRODUCT_FEED

SAMPLE_DEFAULT, SAMPLE_MAX = 30, 100


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``elems``: the elements of a usable response, null for one that can't be used."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    elems = F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")
    return pages.withColumn("elems", F.when(F.col("status_code") == 200, elems))


def usable_pages(pages: DataFrame) -> DataFrame:
    """(page_no, elems): the latest usable fetch of every page, parsed."""
    return (
        parsed_pages(pages)
        .where(F.col("elems").isNotNull())
        .groupBy("page_no")
        .agg(F.max_by("elems", "fetched_at").alias("elems"))
    )


def unusable_pages(pages: DataFrame) -> DataFrame:
    """The responses that can't be used: error objects, failed requests and bodies that were cut off."""
    return parsed_pages(pages).where(F.col("elems").isNull()).drop("elems")


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def raw_products(pages: DataFrame) -> DataFrame:
    """(page_no, pos, product): every JSON object element of the usable pages."""
    exploded = usable_pages(pages).select("page_no", F.posexplode("elems").alias("pos", "product"))
    return exploded.where(is_object(F.col("product")))


def string_field(v: Column, path: str) -> Column:
    """The field's text when it is a JSON string, else ''."""
    field = F.variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(v, path, "string")).otherwise(F.lit(""))


def array_field(v: Column, path: str) -> Column:
    """The field's elements when it is a JSON array, else an empty array."""
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast("array<variant>"))


def sample_feed(pages: DataFrame, n: int = SAMPLE_DEFAULT, product_id: int | None = None) -> DataFrame:
    """(position, doc): the first n raw products (n at most 100), or every copy of one id.

    Products are ordered by page number, then position in the page; ``doc``
    is the product's JSON text.
    """
    products = raw_products(pages)
    order = [F.col("page_no").asc(), F.col("pos").asc()]
    if product_id is None:
        n = max(0, min(int(n), SAMPLE_MAX))
        chosen = products.orderBy(*order).limit(n)
    else:
        chosen = products.where(F.try_variant_get("product", "$.id", "bigint") == F.lit(product_id))
    return with_positions(chosen, order).select(F.col("position").cast("int"), F.to_json("product").alias("doc"))


def _text(v: Column, path: str = "$") -> Column:
    return F.coalesce(F.try_variant_get(v, path, "string"), F.lit(""))


def _number(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, "bigint"), F.lit(0).cast("bigint"))


def _objects(v: Column, path: str, fields: StructType) -> Column:
    return F.transform(array_field(v, path), lambda x: F.struct(*_typed(x, fields)))


def _typed(v: Column, fields: StructType) -> list[Column]:
    """The values of an object under the names and types of ``fields``; missing ones are '', 0 or empty lists."""
    columns = []
    for f in fields:
        path = f"$.{f.name}"
        if isinstance(f.dataType, LongType):
            column = _number(v, path)
        elif isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType):
            column = _objects(v, path, f.dataType.elementType)
        elif isinstance(f.dataType, ArrayType):
            column = F.transform(array_field(v, path), lambda x: _text(x))
        elif fields == META_ENTRY and f.name == "value":
            column = F.to_json(F.try_variant_get(v, path, "variant"))
        else:
            column = _text(v, path)
        columns.append(column.alias(f.name))
    return columns


def decode_feed_pages(pages: DataFrame) -> DataFrame:
    """(page_no, position, the fields of a feed record) for every product object of the usable pages.

    Texts are as sent, with HTML entities left alone; a custom field's value is
    its JSON text. Delivery details (``status``, ``feed_pos``, ``fetched_at``)
    are no part of a product object's record.
    """
    record = StructType([f for f in PRODUCT_FEED if f.name not in ("status", "feed_pos", "fetched_at")])
    return raw_products(pages).select("page_no", (F.col("pos") + 1).alias("position"), *_typed(F.col("product"), record))
