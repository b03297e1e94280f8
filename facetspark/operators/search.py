"""Faceted search over the stored catalog.

The stored tables are normalised: products, terms, and links between them.
``build_search_table`` turns them into one row per top-level product that
carries its card columns, folded keys and every linked term (with the term's
parent), so that each search condition becomes a row predicate and needs no
shuffle. Facet counts come from a single pass over that table.

A filter is described by a ``FilterSpec`` of Columns. ``FilterSpec.of`` builds
one from a ``SearchFilter`` given by a caller (literals, folded on the driver);
the request-log replay builds one from the request columns. Both go through the
same predicate code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from facetspark.functions import fold, fold_text, is_placeholder, like_pattern
from facetspark.functions.text import WHITE_SPACE
from facetspark.operators.ordering import with_positions

PAGE_SIZE = 30

# Term types that are filtered with AND and counted as attribute facets, with
# the request field that carries their chosen names.
ATTRIBUTE_TYPES = ("brand", "pa_application", "pa_color", "pa_composition", "pa_features")
REQUEST_FIELD = {
    "brand": "brands",
    "pa_application": "applications",
    "pa_color": "colors",
    "pa_composition": "compositions",
    "pa_features": "features",
}

SORT_KEYS = ("price_asc", "price_desc", "title_asc", "title_desc", "newest")

SEARCH_TERM = StructType(
    [
        StructField("id", LongType()),
        StructField("type", StringType()),
        StructField("name", StringType()),
        StructField("name_key", StringType()),
        StructField("parent_id", LongType()),
        StructField("parent_name", StringType()),
        StructField("parent_key", StringType()),
        StructField("is_leaf", BooleanType()),
    ]
)

CARD_COLUMNS = ["id", "sku", "title", "slug", "short_description", "price", "image_url", "stock_status", "product_type"]


# --------------------------------------------------------------------------- tables


def top_level(products: DataFrame) -> DataFrame:
    """Stored products that are not variations: the base set of every listing."""
    return products.where(F.col("parent_id").isNull())


def project_cards(products: DataFrame) -> DataFrame:
    """Card columns of top-level products, with '' for missing text."""
    return top_level(products).select(*card_columns())


def card_columns() -> list[Column]:
    return [
        F.col("id"),
        F.coalesce("sku", F.lit("")).alias("sku"),
        F.col("title"),
        F.col("slug"),
        F.coalesce("short_description", F.lit("")).alias("short_description"),
        F.col("price"),
        F.coalesce("image_url", F.lit("")).alias("image_url"),
        F.col("stock_status"),
        F.col("product_type"),
    ]


def term_details(terms: DataFrame) -> DataFrame:
    """Every term with its folded name, its parent term's name and a leaf flag."""
    keyed = terms.select("id", "type", "name", "parent_id", fold("name").alias("name_key"))
    parents = keyed.select(
        F.col("id").alias("_pid"), F.col("name").alias("parent_name"), F.col("name_key").alias("parent_key")
    )
    has_child = terms.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("_cid")).distinct()
    return (
        keyed.join(parents, keyed["parent_id"] == parents["_pid"], "left")
        .join(has_child, keyed["id"] == has_child["_cid"], "left")
        .select(
            "id",
            "type",
            "name",
            "name_key",
            "parent_id",
            "parent_name",
            "parent_key",
            F.col("_cid").isNull().alias("is_leaf"),
        )
    )


def build_search_table(products: DataFrame, terms: DataFrame, links: DataFrame) -> DataFrame:
    """One row per top-level product with card columns, folded keys and terms.

    ``terms`` holds one struct per distinct linked, existing term, ordered by id.
    Links are grouped per product before the join, so rows never multiply.
    """
    details = term_details(terms)
    linked = (
        links.join(details, links["taxonomy_id"] == details["id"])
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set(F.struct(*[details[f.name] for f in SEARCH_TERM.fields]))).alias("terms"))
    )
    top = top_level(products)
    return top.join(linked, top["id"] == linked["product_id"], "left").select(
        *card_columns(),
        F.col("created_at"),
        fold("title").alias("title_key"),
        fold("sku").alias("sku_key"),
        fold("slug").alias("slug_key"),
        F.coalesce(F.col("terms"), F.array().cast(ArrayType(SEARCH_TERM))).alias("terms"),
    )


def leaf_categories(terms: DataFrame) -> DataFrame:
    """Category terms that are no term's parent (a childless root is a leaf)."""
    parents = terms.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("id"))
    return terms.where(F.col("type") == "category").join(parents, "id", "left_anti").select("id", "name", "parent_id")


def drop_placeholders(terms: DataFrame) -> DataFrame:
    """Terms whose names are not placeholders such as N/A."""
    return terms.where(~is_placeholder("name")).select("id", "type", "name")


# --------------------------------------------------------------------------- filters


def _names(values) -> tuple[str, ...]:
    return tuple(v for v in (values or ()) if v is not None)


@dataclass(frozen=True)
class SearchFilter:
    """A faceted-search request as the shop's listing takes it.

    ``categories`` are OR-ed parent-category names; every other list is AND-ed
    within its type. Names compare by folded form; blank values are ignored.
    """

    search: str | None = None
    collection: str | None = None
    categories: tuple[str, ...] = ()
    brands: tuple[str, ...] = ()
    applications: tuple[str, ...] = ()
    colors: tuple[str, ...] = ()
    compositions: tuple[str, ...] = ()
    features: tuple[str, ...] = ()

    def attribute_names(self) -> dict[str, tuple[str, ...]]:
        return {t: _names(getattr(self, REQUEST_FIELD[t])) for t in ATTRIBUTE_TYPES}


def _folded_set(values) -> list[str]:
    out: list[str] = []
    for v in _names(values):
        if v.strip(WHITE_SPACE) == "":
            continue
        k = fold_text(v)
        if k not in out:
            out.append(k)
    return out


@dataclass
class FilterSpec:
    """Filter conditions as Columns; ``None`` means the condition is unset.

    pattern: LIKE pattern over folded title or SKU. collection: folded
    category name. categories: array of folded parent names. attributes: per
    attribute type, an array of folded names that must all be linked.
    """

    pattern: Column | None = None
    collection: Column | None = None
    categories: Column | None = None
    attributes: dict[str, Column] = field(default_factory=dict)

    @staticmethod
    def of(f: SearchFilter) -> "FilterSpec":
        spec = FilterSpec()
        s = (f.search or "").strip(WHITE_SPACE)
        if s:
            spec.pattern = like_pattern(F.lit(fold_text(s)))
        if f.collection is not None and f.collection.strip(WHITE_SPACE):
            spec.collection = F.lit(fold_text(f.collection))
        cats = _folded_set(f.categories)
        if cats:
            spec.categories = F.array(*[F.lit(c) for c in cats])
        for t, names in f.attribute_names().items():
            keys = _folded_set(names)
            if keys:
                spec.attributes[t] = F.array(*[F.lit(k) for k in keys])
        return spec


def _has_term(term_type: Column | str, key: Column) -> Column:
    ty = F.lit(term_type) if isinstance(term_type, str) else term_type
    return F.exists("terms", lambda t: (t["type"] == ty) & (t["name_key"] == key))


def search_condition(pattern: Column) -> Column:
    return pattern.isNull() | F.like(F.col("title_key"), pattern) | F.coalesce(F.like(F.col("sku_key"), pattern), F.lit(False))


def collection_condition(key: Column) -> Column:
    return key.isNull() | _has_term("category", key)


def categories_condition(keys: Column) -> Column:
    hit = F.exists("terms", lambda t: (t["type"] == "category") & F.coalesce(F.array_contains(keys, t["parent_key"]), F.lit(False)))
    return F.coalesce(keys.isNull() | (F.size(keys) == 0) | hit, F.lit(True))


def attributes_condition(term_type: str, keys: Column) -> Column:
    return F.coalesce(F.forall(keys, lambda v: _has_term(term_type, v)), F.lit(True))


def filter_condition(spec: FilterSpec, without: tuple[str, ...] = ()) -> Column:
    """AND of the set conditions, leaving out those named in ``without``.

    ``without`` may hold 'search', 'collection', 'categories' or 'attributes'.
    """
    conds: list[Column] = []
    if spec.pattern is not None and "search" not in without:
        conds.append(F.coalesce(search_condition(spec.pattern), F.lit(False)))
    if spec.collection is not None and "collection" not in without:
        conds.append(F.coalesce(collection_condition(spec.collection), F.lit(False)))
    if spec.categories is not None and "categories" not in without:
        conds.append(categories_condition(spec.categories))
    if "attributes" not in without:
        for t, keys in spec.attributes.items():
            conds.append(attributes_condition(t, keys))
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def filter_products(search_table: DataFrame, f: SearchFilter) -> DataFrame:
    """Ids of the top-level products that pass the filter."""
    return search_table.where(filter_condition(FilterSpec.of(f))).select("id")


def count_matches(search_table: DataFrame, f: SearchFilter) -> DataFrame:
    """One row: the number of matching top-level products."""
    return filter_products(search_table, f).agg(F.count(F.lit(1)).alias("total"))


def search(search_table: DataFrame, text: str | None) -> DataFrame:
    return filter_products(search_table, SearchFilter(search=text))


def has_term(search_table: DataFrame, term_type: str, name: str) -> DataFrame:
    """Products linked to a term of this type whose folded name matches."""
    return search_table.where(_has_term(term_type, F.lit(fold_text(name)))).select("id")


def has_all_terms(search_table: DataFrame, term_type: str, names) -> DataFrame:
    """Products that link every chosen name of one type (AND)."""
    keys = _folded_set(names)
    cond = F.lit(True)
    for k in keys:
        cond = cond & _has_term(term_type, F.lit(k))
    return search_table.where(cond).select("id")


def in_collection(search_table: DataFrame, name: str | None) -> DataFrame:
    return filter_products(search_table, SearchFilter(collection=name))


def in_any_category(search_table: DataFrame, names) -> DataFrame:
    return filter_products(search_table, SearchFilter(categories=tuple(names or ())))


# --------------------------------------------------------------------------- sorting and paging


def sort_order(sort_key: str | None) -> list[Column]:
    """Sort expressions of one of the five sort keys; unknown keys mean newest."""
    if sort_key == "price_asc":
        return [F.col("price").asc(), F.col("id").asc()]
    if sort_key == "price_desc":
        return [F.col("price").desc(), F.col("id").asc()]
    if sort_key == "title_asc":
        return [F.col("title_key").asc(), F.col("id").asc()]
    if sort_key == "title_desc":
        return [F.col("title_key").desc(), F.col("id").asc()]
    return [F.col("created_at").desc(), F.col("id").desc()]


def normalize_sort(sort_key: str | None) -> str:
    return sort_key if sort_key in SORT_KEYS else "newest"


def normalize_page(page: int | None) -> int:
    return 1 if page is None or page < 1 else int(page)


def sort_products(search_table: DataFrame, f: SearchFilter, sort_key: str | None) -> DataFrame:
    """Every match with its position 1..n under the sort key."""
    matches = search_table.where(filter_condition(FilterSpec.of(f)))
    return with_positions(matches.select("id", "price", "title_key", "created_at"), sort_order(sort_key)).select(
        F.col("position").cast("int"), "id"
    )


def page_rows(matches: DataFrame, sort_key: str | None, page: int | None) -> DataFrame:
    """Rows of one page with their positions.

    Only the id and the sort columns are sorted; the other columns join the
    page's few rows afterwards. Pages that start past 2^31 rows are empty.
    """
    order = sort_order(sort_key)
    offset = (normalize_page(page) - 1) * PAGE_SIZE
    keys = matches.select("id", "price", "title_key", "created_at")
    top = keys.orderBy(*order).offset(offset).limit(PAGE_SIZE) if offset < 1 << 31 else keys.limit(0)
    # At most PAGE_SIZE rows remain, so a window over them is cheap.
    numbered = top.select("id", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int").alias("position"))
    return matches.join(F.broadcast(numbered), "id")


def paginate(search_table: DataFrame, f: SearchFilter, sort_key: str | None, page: int | None) -> DataFrame:
    matches = search_table.where(filter_condition(FilterSpec.of(f)))
    return page_rows(matches, sort_key, page).select("position", "id")


def envelope_columns(total: Column, page: int | None) -> list[Column]:
    p = normalize_page(page)
    pages = F.when(total == 0, F.lit(0)).otherwise(F.ceil(total / F.lit(PAGE_SIZE))).cast("long")
    return [
        total.cast("long").alias("total"),
        F.lit(p).cast("int").alias("page"),
        F.lit(PAGE_SIZE).cast("int").alias("page_size"),
        pages.alias("total_pages"),
        F.lit(p > 1).alias("has_prev"),
        (F.lit(p) < pages).alias("has_next"),
    ]


def page_envelope(search_table: DataFrame, f: SearchFilter, page: int | None) -> DataFrame:
    """One row of paging fields for the filter's result."""
    counted = count_matches(search_table, f)
    return counted.select(*envelope_columns(F.col("total"), page))


def primary_category_of(terms: Column | str = "terms") -> Column:
    """The highest-id linked category with a parent, else the highest-id root."""
    cats = F.filter(terms, lambda t: t["type"] == "category")
    children = F.filter(cats, lambda t: t["parent_id"].isNotNull())
    return F.when(F.size(children) > 0, F.try_element_at(children, F.lit(-1))).otherwise(
        F.try_element_at(cats, F.lit(-1))
    )


def collection_names(terms: Column | str = "terms") -> Column:
    """Names of linked collection terms in id order."""
    return F.transform(F.filter(terms, lambda t: t["type"] == "collection"), lambda t: t["name"])


def catalog_page(search_table: DataFrame, f: SearchFilter, sort_key: str | None, page: int | None) -> DataFrame:
    """One sorted page of cards with the total, primary category and collections."""
    matches = search_table.where(filter_condition(FilterSpec.of(f)))
    total = matches.agg(F.count(F.lit(1))).scalar()
    rows = page_rows(matches, sort_key, page)
    return rows.select(
        F.col("position"),
        *CARD_COLUMNS,
        total.cast("long").alias("total"),
        primary_category_of()["name"].alias("primary_category"),
        collection_names().alias("collections"),
    )


# --------------------------------------------------------------------------- facets


def facet_entries(search_table: DataFrame, spec: FilterSpec, keep: tuple[str, ...] = ("attributes", "collections", "categories")) -> DataFrame:
    """(id, facet, key, name) for every facet option a product contributes.

    One pass: the search and attribute conditions filter rows; the collection
    (c) and category (k) conditions are evaluated per row, because the
    collection facet ignores the collection filter and the category facet
    ignores the category filter. ``facet`` is the term type for attribute
    options, 'collections' for leaf categories and 'categories' for parents.
    """
    base = filter_condition(spec, without=("collection", "categories"))
    c = filter_condition(FilterSpec(collection=spec.collection)) if spec.collection is not None else F.lit(True)
    k = filter_condition(FilterSpec(categories=spec.categories)) if spec.categories is not None else F.lit(True)
    rows = search_table.where(base).select("id", c.alias("_c"), k.alias("_k"), "terms")
    return explode_facets(rows, keep=keep)


def explode_facets(rows: DataFrame, group: list[str] | None = None,
                   keep: tuple[str, ...] = ("attributes", "collections", "categories")) -> DataFrame:
    """Facet options of rows that carry ``id``, ``terms`` and the flags ``_c`` and ``_k``."""
    g = list(group or [])
    attr_types = F.array(*[F.lit(t) for t in ATTRIBUTE_TYPES])
    entry = StructType(
        [StructField("facet", StringType()), StructField("key", StringType()), StructField("name", StringType())]
    )

    def per_term(t: Column) -> Column:
        first = F.when(
            F.lit("attributes" in keep) & F.col("_c") & F.col("_k") & F.array_contains(attr_types, t["type"]),
            F.struct(t["type"].alias("facet"), t["name_key"].alias("key"), t["name"].alias("name")),
        ).when(
            F.lit("collections" in keep) & F.col("_k") & (t["type"] == "category") & t["is_leaf"],
            F.struct(F.lit("collections").alias("facet"), t["name_key"].alias("key"), t["name"].alias("name")),
        )
        second = F.when(
            F.lit("categories" in keep) & F.col("_c") & (t["type"] == "category") & t["parent_key"].isNotNull(),
            F.struct(F.lit("categories").alias("facet"), t["parent_key"].alias("key"), t["parent_name"].alias("name")),
        )
        return F.array(first.cast(entry), second.cast(entry))

    entries = F.filter(F.flatten(F.transform("terms", per_term)), lambda e: e.isNotNull())
    return rows.select(*g, "id", F.explode(entries).alias("e")).select(*g, "id", "e.facet", "e.key", "e.name")


def count_facets(entries: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Distinct products and the smallest raw name per facet option.

    Two aggregation levels, each combined map-side: first per product and
    option, then per option, so a popular option is never one big group.
    """
    g = list(group or [])
    per_product = entries.groupBy(*g, "facet", "key", "id").agg(F.min("name").alias("name"))
    return per_product.groupBy(*g, "facet", "key").agg(
        F.count(F.lit(1)).alias("count"), F.min("name").alias("name")
    )


def facet_attributes(search_table: DataFrame, f: SearchFilter) -> DataFrame:
    counted = count_facets(facet_entries(search_table, FilterSpec.of(f), keep=("attributes",)))
    return counted.select(F.col("facet").alias("type"), "name", "count")


def facet_collections(search_table: DataFrame, f: SearchFilter) -> DataFrame:
    counted = count_facets(facet_entries(search_table, FilterSpec.of(f), keep=("collections",)))
    return counted.select("name", "count")


def facet_categories(search_table: DataFrame, f: SearchFilter) -> DataFrame:
    counted = count_facets(facet_entries(search_table, FilterSpec.of(f), keep=("categories",)))
    return counted.select("name", "count")


def facet_label(facet: Column) -> Column:
    return F.when(facet == "brand", F.lit("brands")).otherwise(facet)


def panel_rows(counted: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Facet options as the side panel lists them: placeholders hidden."""
    g = list(group or [])
    return counted.where(~is_placeholder("name") & (F.col("count") > 0)).select(
        *g, facet_label(F.col("facet")).alias("facet"), "name", "count"
    )


def facet_panel(search_table: DataFrame, f: SearchFilter) -> DataFrame:
    """Live facet options with distinct-product counts for the filter."""
    return panel_rows(count_facets(facet_entries(search_table, FilterSpec.of(f))))


# Facets in the order in which the side panel shows them, with the filter field that holds each one's choices.
PANEL_FIELDS = (("brands", "brands"), ("collections", "collection"), ("categories", "categories")) + tuple(
    (t, REQUEST_FIELD[t]) for t in ATTRIBUTE_TYPES if t != "brand"
)


def mark_facet_choices(search_table: DataFrame, f: SearchFilter) -> DataFrame:
    """(position, facet, name, count, selected): the side panel in display order, the filter's own choices marked.

    A choice is marked only where it is exactly the name shown, though filters
    ignore case, accents and padding.
    """
    chosen = F.lit(False)
    for facet, request_field in PANEL_FIELDS:
        values = getattr(f, request_field)
        names = _names((values,) if isinstance(values, str) else values)
        chosen = chosen | ((F.col("facet") == facet) & F.col("name").isin(*names))
    place = F.array_position(F.array(*(F.lit(facet) for facet, _ in PANEL_FIELDS)), F.col("facet"))
    panel = facet_panel(search_table, f).withColumn("selected", chosen).withColumn("place", place).withColumn("name_key", fold("name"))
    ordered = with_positions(panel, [F.col("place").asc(), F.col("name_key").asc(), F.col("name").asc()])
    return ordered.select(F.col("position").cast("int"), "facet", "name", "count", "selected")


def category_names(terms: Column | str = "terms") -> Column:
    """Names of linked categories: roots first, then the rest, each by id."""
    cats = F.filter(terms, lambda t: t["type"] == "category")
    roots = F.filter(cats, lambda t: t["parent_id"].isNull())
    rest = F.filter(cats, lambda t: t["parent_id"].isNotNull())
    return F.transform(F.concat(roots, rest), lambda t: t["name"])


def export_documents(search_table: DataFrame, f: SearchFilter, sort_key: str | None, page: int | None) -> DataFrame:
    """(position, doc): one JSON card per row of the page, plus the envelope at position 0.

    The envelope holds the paging fields and the facet panel as an object from
    facet to its options in name order. The panel has at most one row per
    option, so gathering it into one object is bounded by the catalog's terms.
    """
    spec = FilterSpec.of(f)
    matches = search_table.where(filter_condition(spec))
    cards = page_rows(matches, sort_key, page).select(
        "position",
        F.to_json(
            F.struct(
                *CARD_COLUMNS,
                collection_names().alias("collections"),
                category_names().alias("categories"),
            )
        ).alias("doc"),
    )
    panel = panel_rows(count_facets(facet_entries(search_table, spec)))
    per_facet = panel.groupBy("facet").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("name", "count"))), lambda o: F.struct(o["name"].alias("name"), o["count"].alias("count"))).alias("options")
    )
    facets = per_facet.agg(F.map_from_entries(F.collect_list(F.struct("facet", "options"))).alias("facets")).scalar()
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    envelope = total.select(
        F.lit(0).cast("int").alias("position"),
        F.to_json(F.struct(*envelope_columns(F.col("total"), page), facets.alias("facets"))).alias("doc"),
    )
    return cards.unionByName(envelope)
