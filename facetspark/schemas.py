"""Declared schemas of the feeds and of the stored catalog tables."""

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRICE = DecimalType(10, 2)

TERM_REF = _struct(("id", LongType()), ("name", StringType()), ("slug", StringType()))
IMAGE = _struct(("src", StringType()))
FEED_ATTRIBUTE = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("options", ArrayType(StringType())),
)
META_ENTRY = _struct(("key", StringType()), ("value", StringType()))

PRODUCT_FEED = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("sku", StringType()),
    ("type", StringType()),
    ("price", StringType()),
    ("description", StringType()),
    ("short_description", StringType()),
    ("stock_status", StringType()),
    ("parent_id", LongType()),
    ("categories", ArrayType(TERM_REF)),
    ("tags", ArrayType(TERM_REF)),
    ("brands", ArrayType(TERM_REF)),
    ("images", ArrayType(IMAGE)),
    ("attributes", ArrayType(FEED_ATTRIBUTE)),
    ("meta_data", ArrayType(META_ENTRY)),
    ("status", StringType()),
    ("feed_pos", LongType()),
    ("fetched_at", TimestampType()),
)

VARIATION_ATTRIBUTE = _struct(("name", StringType()), ("slug", StringType()), ("option", StringType()))
VARIATION_FEED = _struct(
    ("id", LongType()),
    ("sku", StringType()),
    ("price", StringType()),
    ("stock_status", StringType()),
    ("image", IMAGE),
    ("attributes", ArrayType(VARIATION_ATTRIBUTE)),
    ("parent_id", LongType()),
    ("fetched_at", TimestampType()),
)

CATEGORY_FEED = _struct(
    ("id", LongType()), ("name", StringType()), ("slug", StringType()), ("parent", LongType())
)

FEED_PAGES = _struct(
    ("page_no", LongType()),
    ("fetched_at", TimestampType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
)

PRODUCTS = _struct(
    ("id", LongType()),
    ("sku", StringType()),
    ("title", StringType()),
    ("slug", StringType()),
    ("description", StringType()),
    ("short_description", StringType()),
    ("price", PRICE),
    ("image_url", StringType()),
    ("stock_status", StringType()),
    ("product_type", StringType()),
    ("parent_id", LongType()),
    ("created_at", TimestampType()),
)
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

TERMS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("slug", StringType()),
    ("type", StringType()),
    ("parent_id", LongType()),
    ("count", LongType()),
)
TERM_COLUMNS = [f.name for f in TERMS.fields]

LINKS = _struct(("product_id", LongType()), ("taxonomy_id", LongType()))

META = _struct(
    ("product_id", LongType()),
    ("pos", IntegerType()),
    ("meta_key", StringType()),
    ("meta_value", StringType()),
)

STAFF_ACCOUNTS = _struct(
    ("id", StringType()),
    ("email", StringType()),
    ("password_hash", StringType()),
    ("created_at", TimestampType()),
)
ACCOUNT_IMPORTS = _struct(("line_no", LongType()), ("email", StringType()), ("password_hash", StringType()))
LOGIN_SESSIONS = _struct(
    ("token", StringType()),
    ("user_id", StringType()),
    ("created_at", TimestampType()),
    ("expires_at", TimestampType()),
)
REQUEST_LOG = _struct(
    ("req_id", LongType()),
    ("ts", TimestampType()),
    ("token", StringType()),
    ("path", StringType()),
    ("slug", StringType()),
    ("search", StringType()),
    ("collection", StringType()),
    ("categories", ArrayType(StringType())),
    ("brands", ArrayType(StringType())),
    ("applications", ArrayType(StringType())),
    ("colors", ArrayType(StringType())),
    ("compositions", ArrayType(StringType())),
    ("features", ArrayType(StringType())),
    ("sort", StringType()),
    ("page", IntegerType()),
    ("remote_addr", StringType()),
    ("user_agent", StringType()),
)

TABLES = {
    "product_feed": PRODUCT_FEED,
    "variation_feed": VARIATION_FEED,
    "category_feed": CATEGORY_FEED,
    "feed_pages": FEED_PAGES,
    "catalog_products": PRODUCTS,
    "catalog_terms": TERMS,
    "catalog_links": LINKS,
    "catalog_meta": META,
    "staff_accounts": STAFF_ACCOUNTS,
    "account_imports": ACCOUNT_IMPORTS,
    "login_sessions": LOGIN_SESSIONS,
    "request_log": REQUEST_LOG,
}
