"""Feed profiling and integrity checks of the stored catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetspark.functions import fold
from facetspark.operators.ordering import with_positions
from facetspark.sources.pages import array_field, is_object, raw_products, string_field


def _field_keys(product: Column) -> Column:
    return F.array_distinct(F.map_keys(F.try_variant_get(product, "$", "map<string,variant>")))


def _attribute_labels(product: Column) -> Column:
    attrs = F.filter(array_field(product, "$.attributes"), is_object)
    return F.transform(
        attrs, lambda a: F.concat(string_field(a, "$.name"), F.lit(" ("), string_field(a, "$.slug"), F.lit(")"))
    )


def _meta_keys(product: Column) -> Column:
    entries = F.filter(
        array_field(product, "$.meta_data"),
        lambda m: is_object(m) & (F.schema_of_variant(F.variant_get(m, "$.key", "variant")) == "STRING"),
    )
    return F.transform(entries, lambda m: F.variant_get(m, "$.key", "string"))


def profile_fields(pages: DataFrame) -> DataFrame:
    """(key, count): raw products carrying each top-level key, null values included."""
    keys = raw_products(pages).select(F.explode(_field_keys(F.col("product"))).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def profile_attributes(pages: DataFrame) -> DataFrame:
    """(label, count): occurrences of 'name (slug)' over the raw products' attributes."""
    labels = raw_products(pages).select(F.explode(_attribute_labels(F.col("product"))).alias("label"))
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("count"))


def profile_meta_keys(pages: DataFrame) -> DataFrame:
    """(meta_key, count): occurrences of every custom-field key, before any filtering."""
    keys = raw_products(pages).select(F.explode(_meta_keys(F.col("product"))).alias("meta_key"))
    return keys.groupBy("meta_key").agg(F.count(F.lit(1)).alias("count"))


def profile_feed(pages: DataFrame) -> DataFrame:
    """(section, label, count, rank): the three profiles in one report, ranked by label.

    Page bodies are parsed once; each product yields its labels of all three
    sections, which one grouped count then totals.
    """
    p = F.col("product")
    tagged = F.concat(
        F.transform(_field_keys(p), lambda k: F.struct(F.lit("fields").alias("section"), k.alias("label"))),
        F.transform(_attribute_labels(p), lambda k: F.struct(F.lit("attributes").alias("section"), k.alias("label"))),
        F.transform(_meta_keys(p), lambda k: F.struct(F.lit("meta_keys").alias("section"), k.alias("label"))),
    )
    report = (
        raw_products(pages)
        .select(F.explode(tagged).alias("x"))
        .groupBy(F.col("x.section").alias("section"), F.col("x.label").alias("label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # Custom-field keys have no bound, so no section is ranked in one task.
    placed = with_positions(report, [F.col("section").asc(), F.col("label").asc()])
    starts = placed.groupBy("section").agg(F.min("position").alias("start"))
    rank = (F.col("position") - F.col("start") + 1).cast("int")
    return placed.join(F.broadcast(starts), "section").select("section", "label", "count", rank.alias("rank"))


def _duplicates(df: DataFrame, table: str, rule: str, cols: list[Column], key: Column) -> DataFrame:
    keyed = df.select(key.cast("string").alias("_k"), *[c.alias(f"_c{i}") for i, c in enumerate(cols)])
    names = [f"_c{i}" for i in range(len(cols))]
    present = F.lit(True)
    for n in names:
        present = present & F.col(n).isNotNull()
    dup = keyed.where(present).groupBy(*names).agg(
        F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    return keyed.join(dup, names, "left_semi").select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("_k").alias("key"))


def length(c: str, n: int) -> Column:
    """True when the text is longer than n characters."""
    return F.coalesce(F.length(c) > n, F.lit(False))


def _missing(df: DataFrame, table: str, rule: str, ref_col: str, target: DataFrame, key: Column) -> DataFrame:
    ids = target.select(F.col("id").alias(ref_col)).distinct()
    return df.where(F.col(ref_col).isNotNull()).join(ids, ref_col, "left_anti").select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), key.cast("string").alias("key")
    )


# Sessions expire this many hours after they are issued.
SESSION_HOURS = 168


def _row_rules(df: DataFrame, table: str, key: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    """One pass over a table: (table, rule, key) for every row rule a row breaks."""
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())
    return df.select(key.cast("string").alias("key"), F.explode(broken).alias("rule")).select(
        F.lit(table).alias("table"), "rule", "key"
    )


def _any_null(*cols: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def check_constraints(products: DataFrame, terms: DataFrame, links: DataFrame, meta: DataFrame,
                      accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """(table, rule, key): every stored row that breaks a rule of the catalog schema.

    Keys: product id and slug, term id and (type, slug), link pair, account id
    and email, session token. Unique text keys compare folded, as the shop's
    case- and accent-insensitive collation does. References: product parent,
    term parent, link ends, field product, session account. Not-null, enum and
    length rules follow the stored column types, and a session must expire
    168 hours after it was issued; these run in one pass per table.
    """
    p, t = products, terms
    link_key = F.concat_ws(":", "product_id", "taxonomy_id")
    meta_key = F.concat_ws(":", "product_id", "pos")
    parts = [
        _row_rules(p, "products", F.col("id"), [
            ("null_column", _any_null("id", "title", "slug", "price", "stock_status", "product_type", "created_at")),
            ("bad_stock_status", ~F.coalesce(F.col("stock_status").isin("in_stock", "out_of_stock"), F.lit(False))),
            ("bad_product_type", ~F.coalesce(F.col("product_type").isin("simple", "variable"), F.lit(False))),
            ("too_long", length("sku", 100) | length("title", 255) | length("slug", 255) | length("image_url", 512)),
            ("price_out_of_range", F.coalesce(F.abs("price") >= 10**8, F.lit(False))),
        ]),
        _duplicates(p, "products", "duplicate_id", [F.col("id")], F.col("id")),
        _duplicates(p, "products", "duplicate_slug", [fold("slug")], F.col("id")),
        _missing(p, "products", "missing_parent", "parent_id", p, F.col("id")),
        _row_rules(t, "terms", F.col("id"), [
            ("null_column", _any_null("id", "name", "slug", "type", "count")),
            ("too_long", length("name", 191) | length("slug", 191) | length("type", 50)),
            ("negative_count", F.coalesce(F.col("count") < 0, F.lit(False))),
        ]),
        _duplicates(t, "terms", "duplicate_id", [F.col("id")], F.col("id")),
        _duplicates(t, "terms", "duplicate_type_slug", [F.col("type"), fold("slug")], F.col("id")),
        _missing(t, "terms", "missing_parent", "parent_id", t, F.col("id")),
        _duplicates(links, "links", "duplicate_link", [F.col("product_id"), F.col("taxonomy_id")], link_key),
        _missing(links, "links", "missing_product", "product_id", p, link_key),
        _missing(links.withColumnRenamed("taxonomy_id", "term_id"), "links", "missing_term", "term_id", t,
                 F.concat_ws(":", "product_id", "term_id")),
        _missing(meta, "meta", "missing_product", "product_id", p, meta_key),
        _row_rules(meta, "meta", meta_key, [("bad_key", F.col("meta_key").isNull() | length("meta_key", 255))]),
        _row_rules(accounts, "accounts", F.col("id"), [
            ("null_column", _any_null("id", "email", "password_hash", "created_at")),
        ]),
        _duplicates(accounts, "accounts", "duplicate_id", [F.col("id")], F.col("id")),
        _duplicates(accounts, "accounts", "duplicate_email", [fold("email")], F.col("id")),
        _duplicates(sessions, "sessions", "duplicate_token", [F.col("token")], F.col("token")),
        _row_rules(sessions, "sessions", F.col("token"), [
            ("bad_token", ~F.coalesce(F.col("token").rlike("^[0-9a-f]{64}$"), F.lit(False))),
            ("bad_expiry", ~F.coalesce(
                F.col("expires_at") == F.col("created_at") + F.expr(f"INTERVAL {SESSION_HOURS} HOURS"), F.lit(False))),
        ]),
        _missing(sessions.withColumnRenamed("user_id", "account_id"), "sessions", "missing_account", "account_id",
                 accounts, F.col("token")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_terms(terms: DataFrame, links: DataFrame) -> DataFrame:
    """(id, type, name, slug): terms no product links and no term names as its parent."""
    linked = links.select(F.col("taxonomy_id").alias("id"))
    parents = terms.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("id"))
    return terms.join(linked, "id", "left_anti").join(parents, "id", "left_anti").select("id", "type", "name", "slug")
