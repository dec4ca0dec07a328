"""An inverted index that maps the categories, colours and sizes in catalog documents to products.

A posting is (field_path, field_value, product_id, occurrences). Searching the documents requires inspecting every
variants array, while searching the postings is a simple predicate that can be pushed down to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    transform,
)

from cartlake.functions.documents import get_json_field_strict, parse_json_object
from cartlake.plans.shapes import with_expensive_column

_VARIANT_FIELDS = ("color", "size")


def build_inverted_index(catalog: DataFrame) -> DataFrame:
    """Build one posting per path, value and product. Values are not normalized, and non-string attributes are skipped."""

    def build_postings(path: str, values: Column) -> Column:
        def build_posting(value: Column) -> Column:
            occurrences = size(values) - size(array_remove(values, value))
            return struct(
                lit(path).alias("field_path"),
                value.alias("field_value"),
                occurrences.alias("occurrences"),
            )

        return coalesce(
            transform(array_distinct(array_compact(values)), build_posting), array()
        )

    postings = concat(
        build_postings("category", array("category")),
        *(
            build_postings(
                f"attributes.{name}",
                array(get_json_field_strict(col("parsed"), name, "string")),
            )
            for name in _VARIANT_FIELDS
        ),
        *(
            build_postings(f"variants.{name}", col(f"variants.{name}"))
            for name in _VARIANT_FIELDS
        ),
    )
    documents = with_expensive_column(
        catalog, "parsed", parse_json_object(col("attributes"))
    )
    return documents.select("*", inline(postings)).select(
        "field_path", "field_value", "product_id", "occurrences"
    )


def search(
    index: DataFrame, category: str, colors: Sequence[str], sizes: Sequence[str]
) -> DataFrame:
    """Return (product_id, color_variants, size_variants) for a category's products in any of the colours or sizes."""
    category_postings = index.filter(_matches_field("category", [category]))
    return _count_variant_hits(index, colors, sizes).join(
        category_postings, "product_id", "left_semi"
    )


def match_counts(
    index: DataFrame, colors: Sequence[str], sizes: Sequence[str]
) -> DataFrame:
    """Compute the same result as `catalog.count_variant_matches` using only the index."""
    documents = index.filter("field_path = 'category'").selectExpr(
        "field_value AS category", "product_id"
    )
    return (
        documents.join(_count_variant_hits(index, colors, sizes), "product_id", "left")
        .groupBy("category")
        .agg(
            count("*").alias("documents"),
            count_if(col("color_variants") > 0).alias("blue_documents"),
            count_if(col("size_variants") > 0).alias("large_documents"),
            count("color_variants").alias("matching_documents"),
        )
    )


def _count_variant_hits(
    index: DataFrame, colors: Sequence[str], sizes: Sequence[str]
) -> DataFrame:
    hits = index.filter(
        _matches_field("variants.color", colors)
        | _matches_field("variants.size", sizes)
    )
    count_exprs = (
        f"sum(IF(field_path = 'variants.{name}', occurrences, 0)) AS {name}_variants"
        for name in _VARIANT_FIELDS
    )
    return hits.groupBy("product_id").agg(*map(expr, count_exprs))


def _matches_field(path: str, values: Sequence[str]) -> Column:
    return (col("field_path") == path) & col("field_value").isin(list(values))
