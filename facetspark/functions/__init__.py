"""Column rules shared by the jobs: text folding, cleaning, slugs, prices."""

from facetspark.functions.text import (
    clean,
    fold,
    fold_text,
    is_placeholder,
    like_pattern,
    pretty_label,
    slugify,
    utrim,
)
from facetspark.functions.values import (
    first_image,
    meta_value_text,
    parent_or_null,
    price_is_parsable,
    price_value,
    product_type,
    stock_status,
)

__all__ = [
    "clean",
    "fold",
    "fold_text",
    "is_placeholder",
    "like_pattern",
    "pretty_label",
    "slugify",
    "utrim",
    "first_image",
    "meta_value_text",
    "parent_or_null",
    "price_is_parsable",
    "price_value",
    "product_type",
    "stock_status",
]
