"""Propagation of product updates and deletes to the search index, product cache, images and catalog documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, when

from cartlake.functions.values import cache_key
from cartlake.model.business import PRODUCT_KEY_PREFIX
from cartlake.model.tables import FOREIGN_KEYS, IMAGES_TABLE, PRODUCT_CHILD_FOREIGN_KEYS
from cartlake.operators.catalog_index import build_inverted_index
from cartlake.operators.maintenance import delete_rows
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import union_all
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Change, Replace, Store, Upsert

SEARCH_INDEX = "index/catalog"
PRODUCT_CACHE = "cache/products"
INVALIDATED_KEYS = "cache/invalidated_products"

_PRODUCT_KEY = ["product_id"]
# Maps each table whose references block a product's deletion to the output column that counts those references.
_BLOCKING_COUNT_COLUMNS = {
    "cart_items": "blocking_cart_lines",
    "order_items": "blocking_order_lines",
    "return_items": "blocking_return_lines",
}


def get_or_build_search_index(shop: Shop) -> DataFrame:
    """Return the stored catalog search index, building it first if it does not exist."""
    if SEARCH_INDEX not in shop.output:
        shop.output.commit({SEARCH_INDEX: build_index_change(shop.catalog)})
    return shop.output.read(SEARCH_INDEX)


def build_index_change(catalog: DataFrame) -> Replace:
    """Build the change that reindexes the whole catalog, partitioned by field path and clustered by field value."""
    return Replace(
        build_inverted_index(catalog), ["field_path"], ["field_value", "product_id"]
    )


def build_cache_and_index_changes(
    store: Store, changed_products: DataFrame, documents: DataFrame
) -> dict[str, Change]:
    """Build the changes that invalidate the cache for `changed_products` and update the search index, if it exists.

    `documents` must hold all of the documents that those products have after the change.
    """
    changes = {
        INVALIDATED_KEYS: Append(
            changed_products.select(
                cache_key(PRODUCT_KEY_PREFIX, "product_id").alias("cache_key")
            )
        )
    }
    if PRODUCT_CACHE in store:
        changes[PRODUCT_CACHE] = Upsert(
            store.read(PRODUCT_CACHE).limit(0), _PRODUCT_KEY, cleared=changed_products
        )
    if SEARCH_INDEX in store:
        changes[SEARCH_INDEX] = Upsert(
            build_inverted_index(documents), _PRODUCT_KEY, cleared=changed_products
        )
    return changes


def delete_unreferenced_products(
    shop: Shop, candidates: DataFrame, images: DataFrame
) -> DataFrame:
    """Delete candidate products with their images and documents in one commit, unless a line item references them.

    Returns a row per existing candidate, with outcome 'deleted' or 'blocked', and a row per unknown product ID that
    images reference, with outcome 'orphan_images'. Each row has the counts of referencing cart, order and return
    lines, the counts of deleted and kept images, and a `has_document` flag for the state after the deletion.
    """
    tables = shop.tables(_BLOCKING_COUNT_COLUMNS) | {IMAGES_TABLE: images}
    tables |= {
        name: shop.files(name).read(shop.spark)
        for name in ("products", "product_catalog")
    }
    existing_ids = materialize(
        shop.products.select("product_id").join(candidates, "product_id", "left_semi")
    )
    orphan_ids = (
        images.select("product_id")
        .distinct()
        .join(shop.products, "product_id", "left_anti")
    )
    report_ids = materialize(
        existing_ids.withColumn("is_known", lit(True)).union(
            orphan_ids.selectExpr("*", "false")
        )
    )
    deletion = delete_rows(
        tables, "products", existing_ids, (*FOREIGN_KEYS, *PRODUCT_CHILD_FOREIGN_KEYS)
    )
    deleted_ids = {
        name: df.selectExpr("root AS product_id")
        for name, df in deletion.deleted.items()
    }
    table_changes = {
        shop_table_name(name): Replace(df) for name, df in deletion.tables.items()
    }
    shop.output.commit(
        table_changes
        | build_cache_and_index_changes(
            shop.output, deleted_ids["products"], shop.catalog.limit(0)
        )
    )

    count_sources = {
        column: tables[name] for name, column in _BLOCKING_COUNT_COLUMNS.items()
    }
    count_sources |= {
        "deleted_images": deleted_ids[IMAGES_TABLE],
        "kept_images": shop.table(IMAGES_TABLE),
        "documents": shop.catalog,
    }
    references = union_all(
        df.select("product_id", lit(name).alias("kind"))
        for name, df in count_sources.items()
    )
    counts = references.groupBy("product_id").agg(
        *(count_if(col("kind") == name).alias(name) for name in count_sources)
    )
    outcome = when(~col("is_known"), "orphan_images").when(
        greatest(*_BLOCKING_COUNT_COLUMNS.values()) > 0, "blocked"
    )
    report = report_ids.join(counts, "product_id", "left").fillna(
        0, list(count_sources)
    )
    report = report.select(
        "product_id", outcome.otherwise("deleted").alias("outcome"), *count_sources
    )
    return report.withColumn("has_document", col("documents") > 0).drop("documents")
