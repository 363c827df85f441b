"""The shoe catalog: search results, the products still to fetch, and brand text.

`first_per_product` is a first-row-per-group window that Spark limits before
and after its shuffle, so a product listed in millions of search rows sends one
row per map task. Brand matching runs on the JVM; Python only splits
description HTML into list-item texts, in Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiltie.functions import html as H
from kiltie.functions.text import strip_legal_signs as strip_signs

# Result categories the catalog crawl asks for.
CATEGORIES = ("Shoes", "Boots")

SEARCH_ROW = ["brand", "product_id", "product_name", "category", "search_query"]


def category_filter(searches: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Search rows whose category is exactly one of `categories`."""
    return searches.where(F.col("category").isin(*categories)).select(*SEARCH_ROW, "ingest_ord")


def brand_filter(searches: DataFrame) -> DataFrame:
    """Search rows except children's lines and brands named like a generic label.

    A brand is dropped when, lower-cased, it contains 'kids' or ends with 'boots'
    or 'shoes'.
    """
    low = F.lower(F.col("brand"))
    excluded = low.contains("kids") | low.endswith("boots") | low.endswith("shoes")
    return searches.where(~F.coalesce(excluded, F.lit(False))).select(*SEARCH_ROW, "ingest_ord")


def first_per_product(searches: DataFrame) -> DataFrame:
    """The first search row of each product by load order (then by the row's text)."""
    order = [F.col("ingest_ord")] + [F.col(c) for c in ["brand", "product_name", "category",
                                                        "search_query"]]
    w = Window.partitionBy("product_id").orderBy(*order)
    return (searches.select(*SEARCH_ROW, "ingest_ord")
            .withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank"))


def pending_products(searches: DataFrame, products: DataFrame) -> DataFrame:
    """One search row per product that passes the brand filter and is not stored yet."""
    stored = products.select(F.col("id").alias("product_id"))
    firsts = first_per_product(brand_filter(searches))
    return firsts.join(stored, "product_id", "left_anti").select(*SEARCH_ROW)


def strip_legal_signs(products: DataFrame) -> DataFrame:
    """(id, name, brand) with registered, copyright and trade mark signs removed."""
    return products.select("id", strip_signs(F.col("name")).alias("name"),
                           strip_signs(F.col("brand")).alias("brand"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def list_item_texts(descriptions: pd.Series) -> pd.Series:
    """The direct child texts of every <li> of each description."""
    return descriptions.map(H.list_item_texts)


def whole_word_pattern(word: Column) -> Column:
    """A Java regex matching `word` literally as a whole word, any case, Unicode-aware."""
    quoted = F.replace(word, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit("(?iU)\\b\\Q"), quoted, F.lit("\\E\\b"))


def brand_fragment(description: Column, brand: Column) -> Column:
    """The first list-item text of `description` that names `brand`, signs removed; else NULL."""
    pattern = whole_word_pattern(brand)
    texts = F.transform(list_item_texts(description), lambda t: strip_signs(t))
    matches = F.filter(texts, lambda t: F.regexp_like(t, pattern))
    usable = (F.coalesce(description, F.lit("")) != "") & (F.coalesce(brand, F.lit("")) != "")
    return F.when(usable, F.try_element_at(matches, F.lit(1)))


# DuckDB statements of the same results, over views named like the tables.
CATEGORY_FILTER_SQL = """
select brand, product_id, product_name, category, search_query, ingest_ord
from searches where category in ('Shoes', 'Boots')
"""
BRAND_FILTER_SQL = """
select brand, product_id, product_name, category, search_query, ingest_ord
from searches
where not (contains(lower(brand), 'kids') or ends_with(lower(brand), 'boots')
           or ends_with(lower(brand), 'shoes'))
"""
FIRST_PER_PRODUCT_SQL = """
select brand, product_id, product_name, category, search_query, ingest_ord from (
  select *, row_number() over (partition by product_id
                               order by ingest_ord, brand, product_name, category, search_query) as rn
  from searches) s
where rn = 1
"""
STRIP_LEGAL_SIGNS_SQL = """
select id,
       replace(replace(replace(name, chr(174), ''), chr(169), ''), chr(8482), '') as name,
       replace(replace(replace(brand, chr(174), ''), chr(169), ''), chr(8482), '') as brand
from products
"""
