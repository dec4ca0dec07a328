"""Products, their categories and their catalog documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    lit,
    parse_json,
    posexplode_outer,
    struct,
    substring,
    transform,
    when,
)

from cartlake.functions.documents import (
    get_json_field_strict,
    json_type,
    parse_json_object,
)
from cartlake.functions.values import equals_ignoring_case, map_lookup
from cartlake.model.business import GENERIC_SKU_PREFIX, SKU_PREFIXES
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import skew_join_aggregate, with_expensive_column

BLUE_COLORS = ("blue", "aqua-blue")
LARGE_SIZES = ("L",)
LISTED_ATTRIBUTES = ("size", "color", "material")


def with_category_name(
    products: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `category_name` of each row's own category."""
    return products.join(
        categories.select("category_id", "category_name"), "category_id", how
    )


def category_products(
    products: DataFrame, categories: DataFrame, category: str
) -> DataFrame:
    """The core data of the products directly in a category, whose name may be in any case."""
    chosen = categories.filter(equals_ignoring_case("category_name", category))
    return products.join(chosen, "category_id", "left_semi").select(
        "product_id", "product_name", "base_price", "stock_quantity", "description"
    )


def extract_category_attributes(
    catalog: DataFrame, category: str, names: Sequence[str]
) -> DataFrame:
    """The variants of a category's documents, and as `attr_<name>` those attributes that are JSON strings."""
    documents = _with_parsed_attributes(catalog.filter(col("category") == category))
    attributes = [
        get_json_field_strict(col("parsed"), name, "string").alias(f"attr_{name}")
        for name in names
    ]
    return documents.select("product_id", *attributes, "variants")


def explode_variants(documents: DataFrame) -> DataFrame:
    """One row per variant, numbered from 1. A document without variants keeps one row, numbered 0."""
    details = [
        f"`{name}`"
        for name in documents.columns
        if name not in ("product_id", "variants")
    ]
    return documents.selectExpr(
        "*", "posexplode_outer(variants) AS (index, variant)"
    ).selectExpr(
        "product_id",
        "coalesce(index + 1, 0) AS variant_no",
        *details,
        "variant.size AS variant_size",
        "variant.color AS variant_color",
        "variant.sku",
    )


def get_products_with_attributes(
    products: DataFrame,
    categories: DataFrame,
    catalog: DataFrame,
    category: str,
    names: Sequence[str],
) -> DataFrame:
    """A category's products, one row per variant, with attributes where their document agrees on the category."""
    listed = category_products(products, categories, category)
    return explode_variants(
        listed.join(
            extract_category_attributes(catalog, category, names), "product_id", "left"
        )
    )


def find_low_stock_products(
    products: DataFrame, categories: DataFrame, threshold: int
) -> DataFrame:
    """Products of a known category with fewer units than the threshold, lowest first."""
    scarce = with_category_name(
        products.filter(col("stock_quantity") < threshold), categories
    )
    listed = scarce.select(
        "product_id", "product_name", "category_name", "stock_quantity"
    )
    return listed.orderBy("stock_quantity", "product_id")


def search_variants(
    catalog: DataFrame, category: str, colors: Sequence[str], sizes: Sequence[str]
) -> DataFrame:
    """A category's documents with a variant in one of the colours or sizes. `skus` lists all their variants."""
    matching = F.filter(
        "variants",
        lambda variant: variant["color"].isin(*colors) | variant["size"].isin(*sizes),
    )
    documents = catalog.filter(col("category") == category).select(
        "product_id",
        "attributes",
        F.size("variants").alias("variant_count"),
        F.size(matching).alias("matching_variants"),
        array_join("variants.sku", ",").alias("skus"),
    )
    return documents.filter("matching_variants > 0")


def search_products_by_variant(
    products: DataFrame,
    categories: DataFrame,
    catalog: DataFrame,
    category: str,
    colors: Sequence[str],
    sizes: Sequence[str],
) -> DataFrame:
    """`search_variants` for the products that are in the category now, with their name and price."""
    listed = category_products(products, categories, category).select(
        "product_id", "product_name", "base_price"
    )
    return listed.join(search_variants(catalog, category, colors, sizes), "product_id")


def count_variant_matches(
    catalog: DataFrame, colors: Sequence[str], sizes: Sequence[str]
) -> DataFrame:
    """Per category as the documents spell it: how many have one of the colours, one of the sizes, or either."""
    has_color = exists("variants", lambda variant: variant["color"].isin(*colors))
    has_size = exists("variants", lambda variant: variant["size"].isin(*sizes))
    return (
        catalog.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            count("*").alias("documents"),
            count_if(has_color).alias("blue_documents"),
            count_if(has_size).alias("large_documents"),
            count_if(has_color | has_size).alias("matching_documents"),
        )
    )


def build_documents(
    products: DataFrame, categories: DataFrame, catalog: DataFrame
) -> DataFrame:
    """One nested document per product of a known category, with that category and the shop's own SKUs."""

    def with_own_sku(variant: Column, index: Column) -> Column:
        size, color = variant["size"], variant["color"]
        return struct(
            size.alias("size"),
            color.alias("color"),
            _build_sku(size, color, index).alias("sku"),
        )

    return (
        with_category_name(products, categories)
        .join(catalog, "product_id", "left")
        .select(
            "product_id",
            col("category_name").alias("category"),
            coalesce(parse_json_object(col("attributes")), parse_json(lit("{}"))).alias(
                "attributes"
            ),
            coalesce(transform("variants", with_own_sku), array()).alias("variants"),
            coalesce("tags", array()).alias("tags"),
        )
    )


def init_sync_columns(catalog: DataFrame) -> DataFrame:
    """The documents with the columns in which `synced` keeps track of them."""
    return catalog.selectExpr(
        "*",
        "category AS original_category",
        "bigint(NULL) AS last_change_id",
        "'untouched' AS outcome",
    )


def sync_documents(
    documents: DataFrame, changes: DataFrame, categories: DataFrame
) -> DataFrame:
    """Give each document the category of its product's one change, creating documents as needed.

    A document without a change goes back to how it was before any sync, and is left out if a sync created it.
    """
    moves = with_category_name(changes, categories, "left").select(
        "product_id", "change_id", "category_name"
    )
    is_original = col("outcome") != "created"
    is_changed = col("change_id").isNotNull()
    after = {
        "category": when(is_changed, col("category_name")).otherwise(
            col("original_category")
        ),
        "attributes": when(is_original, col("attributes")).otherwise("{}"),
        "last_change_id": col("change_id"),
        "outcome": when(~is_changed, "untouched")
        .when(is_original, "synced")
        .otherwise("created"),
    }
    merged = documents.join(moves, "product_id", "full").filter(
        is_changed | is_original
    )
    return merged.withColumns(after).select(*documents.columns)


def find_inconsistencies(
    products: DataFrame, categories: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Products without a document, documents without a product, and pairs that disagree on the category."""
    rows = with_category_name(products, categories, "left").selectExpr(
        "product_id", "category_name AS table_category", "true AS has_row"
    )
    documents = catalog.selectExpr(
        "product_id", "category AS document_category", "true AS has_document"
    )
    problem = (
        when(col("has_document").isNull(), "no_document")
        .when(col("has_row").isNull(), "no_product")
        .when(
            ~col("table_category").eqNullSafe(col("document_category")),
            "category_differs",
        )
    )
    return (
        rows.join(documents, "product_id", "full")
        .select(
            "product_id",
            problem.alias("problem"),
            "table_category",
            "document_category",
        )
        .filter("problem IS NOT NULL")
    )


def profile_attributes(catalog: DataFrame) -> DataFrame:
    """How many documents of each category use each top-level attribute with each JSON type."""
    documents = _with_parsed_attributes(catalog.filter("category IS NOT NULL")).filter(
        "parsed IS NOT NULL"
    )
    entries = posexplode_outer(col("parsed").cast("map<string, variant>"))
    usage = materialize(
        documents.select("category", entries.alias("index", "attribute_name", "value"))
        .groupBy(
            "category", "attribute_name", json_type(col("value")).alias("value_type")
        )
        .agg(
            count("*").alias("documents"),
            count_if(expr("coalesce(index, 0) = 0")).alias("first_entries"),
        )
    )
    totals = usage.groupBy("category").agg(
        F.sum("first_entries").alias("category_documents")
    )
    return skew_join_aggregate(
        usage.filter("attribute_name IS NOT NULL").drop("first_entries"),
        totals,
        ["category"],
    )


def _with_parsed_attributes(catalog: DataFrame) -> DataFrame:
    return with_expensive_column(
        catalog, "parsed", parse_json_object(col("attributes"))
    )


def _build_sku(size: Column, color: Column, index: Column) -> Column:
    category = col("category_name")
    prefix = coalesce(map_lookup(SKU_PREFIXES, category), lit(GENERIC_SKU_PREFIX))
    by_look = concat(size, lit("-"), substring(color, 1, 3))
    ending = when(category == "fashion", by_look).otherwise(index.cast("string"))
    return concat(prefix, lit("-"), col("product_id").cast("string"), lit("-"), ending)
