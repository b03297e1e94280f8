"""Staff accounts, login sessions and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.functions import fold, utrim
from facetspark.operators.search import top_level
from facetspark.operators.skew import lookup_join

LISTING_PATHS = ("/products", "/api/v1/products")
DETAIL_PREFIX = "/product/"


def email_key(email: Column | str) -> Column:
    """An email trimmed of white space and lower-cased."""
    return F.lower(utrim(email))


def account_id(key: Column) -> Column:
    """A stable UUID-shaped id derived from the account key.

    Derived rather than random, so a recomputed partition gives the same ids.
    """
    h = F.md5(F.concat(F.lit("account:"), key))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


def upsert_accounts(accounts: DataFrame, imports: DataFrame, mode: str, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Merge an account list by normalised email; returns (accounts, rejects).

    Lines apply in line_no order. Blank emails or passwords are rejected. In
    'upsert' mode a known email takes the line's password hash (the last line
    wins); in 'insert' mode a known or repeated email is rejected. New emails
    get a fresh id and created_at = run_ts.
    """
    if mode not in ("upsert", "insert"):
        raise ValueError(f"mode must be 'upsert' or 'insert', not {mode!r}")
    lines = imports.select("line_no", email_key("email").alias("email"), "password_hash")
    blank = (
        F.when(F.coalesce(F.col("email"), F.lit("")) == "", F.lit("blank_email"))
        .when(F.coalesce(F.col("password_hash"), F.lit("")) == "", F.lit("blank_password"))
    )
    checked = lines.withColumn("reason", blank)
    valid = checked.where(F.col("reason").isNull())
    stored = accounts.select(email_key("email").alias("email"), "password_hash", "created_at", "id")
    known = stored.select("email", F.lit(True).alias("_known"))

    per_key = valid.groupBy("email").agg(
        F.min("line_no").alias("first_line"),
        F.min_by("password_hash", "line_no").alias("first_hash"),
        F.max_by("password_hash", "line_no").alias("last_hash"),
    )
    ts = F.lit(run_ts).cast("timestamp")
    if mode == "upsert":
        j = stored.join(per_key, "email", "full")
        merged = j.select(
            "email",
            F.coalesce("last_hash", "password_hash").alias("password_hash"),
            F.coalesce("created_at", ts).alias("created_at"),
            F.coalesce("id", account_id(F.col("email"))).alias("id"),
        )
        later = checked.where(F.lit(False)).select("line_no", "reason")
    else:
        fresh = per_key.join(known, "email", "left_anti")
        merged = stored.unionByName(
            fresh.select(
                "email",
                F.col("first_hash").alias("password_hash"),
                ts.alias("created_at"),
                account_id(F.col("email")).alias("id"),
            )
        )
        with_first = valid.join(per_key.select("email", "first_line"), "email").join(known, "email", "left")
        later = with_first.where(F.col("_known").isNotNull() | (F.col("line_no") != F.col("first_line"))).select(
            "line_no",
            F.when(F.col("_known").isNotNull(), F.lit("exists")).otherwise(F.lit("duplicate")).alias("reason"),
        )
    rejects = checked.where(F.col("reason").isNotNull()).select("line_no", "reason").unionByName(later)
    return merged.select("email", "password_hash", "created_at", "id"), rejects


def session_accounts(sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sessions of existing accounts with the account's email; unique on token."""
    return sessions.join(accounts.select(F.col("id").alias("user_id"), "email"), "user_id").select(
        "token", "user_id", "email", F.col("created_at").alias("s_created"), F.col("expires_at").alias("s_expires")
    )


def attribute_requests(requests: DataFrame, sessions: DataFrame, accounts: DataFrame,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """(req_id, user_id, email): the account whose live session the token names.

    A session is live for ``created_at <= ts < expires_at``. Empty or missing
    tokens never resolve. The log is read once; requests of one token spread
    over several tasks. Columns named in ``carry`` are passed through, so
    callers need not join back.
    """
    r = requests.select("req_id", "ts", "token", *[c for c in carry if c not in ("req_id", "ts", "token")])
    live = (F.col("token_set") & (F.col("s_created") <= F.col("ts"))) & (F.col("ts") < F.col("s_expires"))
    r = r.withColumn("token_set", F.coalesce(F.col("token") != "", F.lit(False)))
    joined = lookup_join(r, session_accounts(sessions, accounts), "token", "req_id", live)
    return joined.select("req_id", "user_id", "email", *carry)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def account_activity(requests: DataFrame, sessions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests per account and UTC day, split by listing, detail and other routes."""
    r = attribute_requests(requests, sessions, accounts, carry=("ts", "path")).where(F.col("user_id").isNotNull())
    listing = F.col("path").isin(*LISTING_PATHS)
    detail = F.coalesce(F.col("path").startswith(DETAIL_PREFIX), F.lit(False))
    return r.groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.first("email").alias("email"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(listing, 1)).alias("listings"),
        F.count(F.when(detail & ~listing, 1)).alias("details"),
        F.count(F.when(~listing & ~detail, 1)).alias("others"),
    ).select("user_id", "email", "day", "requests", "listings", "details", "others")


def slug_products(slugs: DataFrame, products: DataFrame) -> DataFrame:
    """(slug, product_id): the top-level product that each distinct slug names; slugs that name none are left out."""
    keys = slugs.select("slug").where(F.col("slug").isNotNull()).distinct().withColumn("slug_key", fold("slug"))
    top = top_level(products).select(F.col("id").alias("product_id"), fold("slug").alias("slug_key"))
    return keys.join(top, "slug_key").groupBy("slug").agg(F.min("product_id").alias("product_id"))


def detail_requests(requests: DataFrame, products: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(req_id, slug, product_id, found) for every request that names a slug.

    Only distinct slugs are folded and looked up; requests then join that
    small map, those of one slug spread over several tasks. Columns
    named in ``carry`` are passed through.
    """
    r = requests.where(F.col("slug").isNotNull()).select("req_id", "slug", *carry)
    joined = lookup_join(r, slug_products(r, products), "slug", "req_id")
    return joined.select("req_id", "slug", "product_id", F.col("product_id").isNotNull().alias("found"), *carry)


def product_views(requests: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, day, views): product pages served per product and UTC day."""
    found = detail_requests(requests, products, carry=("ts",)).where(F.col("found"))
    return (
        found.groupBy("product_id", utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
