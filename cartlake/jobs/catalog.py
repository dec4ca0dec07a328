"""Jobs for searching, rebuilding, caching and monitoring the product catalog."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.times import timestamp_literal
from cartlake.functions.values import is_in_ids
from cartlake.model.business import AS_OF
from cartlake.operators import caches, catalog, catalog_index, events
from cartlake.plans.lineage import keeping_only_result, materialize
from cartlake.sources.assortment import PRODUCT_CACHE, get_or_build_search_index
from cartlake.sources.shop import Shop, restore_stored_ids
from cartlake.sources.store import Replace

_VIEW_EVENT_COLUMNS = ("product_id", "event_time")


def category_products(
    spark: SparkSession, data_dir: str, *, category: str = "fashion"
) -> DataFrame:
    """List the name, price, stock and description of a category's products, without reading the catalog."""
    shop = Shop(spark, data_dir)
    return catalog.category_products(shop.products, shop.categories, category)


def catalog_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "fashion",
    attributes: Sequence[str] = catalog.LISTED_ATTRIBUTES,
) -> DataFrame:
    """List the selected attributes and all variants of a category's documents, reading only the catalog."""
    return catalog.explode_variants(
        catalog.extract_category_attributes(
            Shop(spark, data_dir).catalog, category, attributes
        )
    )


def catalog_variant_search(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "fashion",
    colors: Sequence[str] = catalog.BLUE_COLORS,
    sizes: Sequence[str] = catalog.LARGE_SIZES,
) -> DataFrame:
    """Find a category's documents with a variant in any of the given colours or sizes, reading only the catalog."""
    return catalog.search_variants(
        Shop(spark, data_dir).catalog, category, colors, sizes
    )


def catalog_match_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    colors: Sequence[str] = catalog.BLUE_COLORS,
    sizes: Sequence[str] = catalog.LARGE_SIZES,
) -> DataFrame:
    """Count the documents in each category, and how many match the colour and size filters."""
    return catalog.count_variant_matches(Shop(spark, data_dir).catalog, colors, sizes)


def indexed_variant_search(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    category: str = "fashion",
    colors: Sequence[str] = catalog.BLUE_COLORS,
    sizes: Sequence[str] = catalog.LARGE_SIZES,
) -> DataFrame:
    """Find a category's products in any of the given colours or sizes, using the search index instead of the catalog.

    The index is built first if `output_dir` has none. Returns each product's variant match counts by colour and size.
    """
    return catalog_index.search(
        get_or_build_search_index(Shop(spark, data_dir, output_dir)),
        category,
        colors,
        sizes,
    )


def indexed_match_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    colors: Sequence[str] = catalog.BLUE_COLORS,
    sizes: Sequence[str] = catalog.LARGE_SIZES,
) -> DataFrame:
    """Compute `catalog_match_counts` from the search index, which is built first if `output_dir` has none."""
    return catalog_index.match_counts(
        get_or_build_search_index(Shop(spark, data_dir, output_dir)), colors, sizes
    )


def build_catalog_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one nested document per product, with its current category and the shop's internal SKUs.

    Returns one row per variant of the written documents; a document with no variants has one row with `variant_no` 0.
    """
    shop = Shop(spark, data_dir, output_dir)
    documents_df = catalog.build_documents(shop.products, shop.categories, shop.catalog)
    return catalog.explode_variants(
        shop.output.save("collection/built_catalog", Replace(documents_df))
    ).selectExpr(
        "product_id",
        "variant_no",
        "category",
        "variant_size",
        "variant_color",
        "sku",
        "size(tags) AS tag_count",
    )


def hot_product_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    k: int = 100,
) -> DataFrame:
    """Overwrite the product cache with JSON records for the k most viewed products, each with a ten-minute TTL."""
    return _warm_product_cache(Shop(spark, data_dir, output_dir), as_of, k).drop(
        "loaded_at", "expires_at"
    )


@keeping_only_result
def product_cache_reads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Replay page views against a read-through product cache with a ten-minute TTL.

    Labels each view as 'hit', 'miss' or 'not_found', and writes the latest cache record for each product. If the shop
    has no catalog, the records contain only the core product fields.
    """
    shop = Shop(spark, data_dir, output_dir)
    reads_df = materialize(
        events.deduplicate_events(
            events.filter_page_views(shop.events, *_VIEW_EVENT_COLUMNS),
            *_VIEW_EVENT_COLUMNS,
        )
    )
    misses_df = materialize(caches.find_cache_misses(reads_df, shop.products))
    latest_loads_df = misses_df.groupBy("product_id").agg(
        F.max("event_time").alias("loaded_at")
    )
    records_df = caches.build_product_records(
        shop.products.join(latest_loads_df, "product_id"), _read_product_catalog(shop)
    )
    shop.output.commit({PRODUCT_CACHE: Replace(records_df, bucket_by="product_id")})
    return restore_stored_ids(
        caches.resolve_cache_reads(
            reads_df, misses_df, shop.products, _read_product_catalog(shop)
        )
    )


def product_cache_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    k: int = 100,
    product_ids: Sequence[int] = (),
) -> DataFrame:
    """Look up products in the cache, falling back to the source tables for missing, expired or stale records.

    Returns all products unless `product_ids` is given, in which case only their cache buckets are read. If there is
    no cache, it is first warmed with the k most viewed products.
    """
    shop = Shop(spark, data_dir, output_dir)
    cache_df = (
        shop.output.read(PRODUCT_CACHE)
        if PRODUCT_CACHE in shop.output
        else _warm_product_cache(shop, as_of, k)
    )
    input_dfs = shop.products, _read_product_catalog(shop), cache_df
    filtered_dfs = (
        df.filter(is_in_ids("product_id", product_ids)) if product_ids else df
        for df in input_dfs
    )
    return caches.look_up_products(*filtered_dfs, timestamp_literal(as_of))


def catalog_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are inconsistent between the product table and the catalog."""
    shop = Shop(spark, data_dir)
    return catalog.find_inconsistencies(shop.products, shop.categories, shop.catalog)


def catalog_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attribute names and value types per category to reveal schema drift, such as misspelled names."""
    return catalog.profile_attributes(Shop(spark, data_dir).catalog)


def _warm_product_cache(shop: Shop, as_of: datetime, k: int) -> DataFrame:
    top_products_df = caches.get_most_viewed_products(
        shop.events, shop.products, k
    ).withColumn("loaded_at", timestamp_literal(as_of))
    records_df = caches.build_product_records(
        top_products_df, _read_product_catalog(shop), "view_count"
    )
    return shop.output.save(PRODUCT_CACHE, Replace(records_df, bucket_by="product_id"))


def _read_product_catalog(shop: Shop) -> DataFrame:
    return shop.table_or_empty("product_catalog")
