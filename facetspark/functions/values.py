"""Value rules for feed records: prices, stock, types, images, field values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetspark.functions.text import utrim

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Prices must stay below this absolute value to fit decimal(10,2).
PRICE_LIMIT = 10**8


def price_is_parsable(price_text: Column | str) -> Column:
    """True when the trimmed text reads as a decimal number."""
    return F.coalesce(utrim(price_text).rlike(_NUMBER), F.lit(False))


def price_value(price_text: Column | str) -> Column:
    """The trimmed price rounded half away from zero to cents, as decimal(38,2).

    Null when the text is not a number or does not fit decimal(38,2).
    """
    t = utrim(price_text)
    return F.when(price_is_parsable(price_text), t.try_cast("decimal(38,2)"))


def stock_status(raw: Column | str) -> Column:
    """'in_stock' only for exactly 'instock'; everything else is out of stock."""
    return F.when(_c(raw) == "instock", F.lit("in_stock")).otherwise(F.lit("out_of_stock"))


def product_type(raw: Column | str) -> Column:
    """'variable' only for exactly 'variable'; everything else is simple."""
    return F.when(_c(raw) == "variable", F.lit("variable")).otherwise(F.lit("simple"))


def parent_or_null(raw: Column | str) -> Column:
    """Parent id 0 (or null) means none."""
    c = _c(raw)
    return F.when(c != 0, c)


def first_image(images: Column | str) -> Column:
    """First image URL of an image list, or ''."""
    return F.coalesce(F.try_element_at(_c(images), F.lit(1)).getField("src"), F.lit(""))


def meta_value_text(raw_json: Column | str) -> Column:
    """Text of a custom-field value given as raw JSON.

    Null or JSON null gives ''; a JSON string gives its unquoted content;
    anything else keeps its raw JSON text.
    """
    c = _c(raw_json)
    trimmed = utrim(c)
    as_string = F.get_json_object(F.concat(F.lit('{"v":'), trimmed, F.lit("}")), "$.v")
    return (
        F.when(c.isNull() | (trimmed == "null"), F.lit(""))
        .when(trimmed.startswith('"'), F.coalesce(as_string, c))
        .otherwise(c)
    )


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
