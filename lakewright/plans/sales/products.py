"""Build a unified product catalog from the catalogs of the two sales systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, try_element_at

from lakewright.functions.text import fold, source_key
from lakewright.operators.similarity import find_single_edit_pairs
from lakewright.operators.skew import lookup
from lakewright.sources.sinks import replace_parquet
from lakewright.sources.tables import read_tables
from lakewright.workspace import materialize

PRODUCT_TABLES = ("f2_products", "f3_catalog")
PRODUCT_ID = "product_unified_id"


def unify_products(f2_products: DataFrame, f3_catalog: DataFrame) -> DataFrame:
    """Build the crosswalk from listings to products. A product's id is its minimum listing key, such as ``f2:17``.

    Listings with the same normalized name and category map to one product. Listings without a name are never merged.
    """
    f2 = f2_products.select(
        lit("f2"), col("product_id").cast("string"), "product_name", "category"
    )
    f3 = f3_catalog.select(
        lit("f3"), "sku", "title", try_element_at("category_path", lit(-1))
    )
    listing_key = source_key(col("source"), col("source_id"))
    listings = (
        f2.union(f3)
        .toDF("source", "source_id", "name_key", "category_key")
        .withColumns({key: fold(col(key)) for key in ("name_key", "category_key")})
        .withColumn(
            "product", concat_ws("|", coalesce("name_key", listing_key), "category_key")
        )
    )
    products = listings.groupBy("product").agg(
        F.min(listing_key).alias(PRODUCT_ID), count("*").alias("n_listings")
    )
    return lookup(listings, products, ["product"], "inner").drop("product")


def build_unified_catalog(crosswalk: DataFrame) -> DataFrame:
    """Return one row per product, taken from the canonical listing whose key is the product id."""
    is_canonical = source_key(col("source"), col("source_id")) == col(PRODUCT_ID)
    return crosswalk.filter(is_canonical).select(
        PRODUCT_ID, "name_key", "category_key", "n_listings"
    )


def find_fuzzy_duplicates(catalog: DataFrame) -> DataFrame:
    """Find product pairs in the same category whose names have an edit distance of 1, for data steward review."""
    return find_single_edit_pairs(
        catalog, PRODUCT_ID, "name_key", ["category_key"]
    ).select(
        col("left")[PRODUCT_ID].alias("left_id"),
        col("right")[PRODUCT_ID].alias("right_id"),
        "left.category_key",
        col("left.name_key").alias("left_name"),
        col("right.name_key").alias("right_name"),
    )


def write_products(
    f2_products: DataFrame, f3_catalog: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``output_dir/crosswalk`` and ``output_dir/catalog``, and return the crosswalk."""
    crosswalk = replace_parquet(
        unify_products(f2_products, f3_catalog), f"{output_dir}/crosswalk"
    )
    replace_parquet(build_unified_catalog(crosswalk), f"{output_dir}/catalog")
    return crosswalk


def read_product_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from the raw catalogs and materialize it so join planning has accurate size statistics."""
    return materialize(
        unify_products(*read_tables(spark, data_dir, *PRODUCT_TABLES)), "products"
    )
