"""Which catalog brands a post names in its title, body or image captions.

Brands and texts meet through an equi-join on words, never brand by text: every
run of word characters in a brand is a whole word of each text that names it. So
a brand is looked up by its longest word, and only those candidates are matched
in full.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiltie.functions import html as H
from kiltie.functions.text import strip_legal_signs
from kiltie.operators.catalog import whole_word_pattern
from kiltie.operators.rollups import submission_media_stats
from kiltie.session import cut_lineage, ship_package


@F.pandas_udf(T.ArrayType(T.StringType()))
def _text_runs(bodies: pd.Series) -> pd.Series:
    return bodies.map(H.text_runs)


def _folded(word: Column) -> Column:
    """`word` with everything that case-insensitive matching ignores evened out.

    Both case changes are needed for letters such as the two forms of sharp s;
    the dot above is what lower-casing a dotted capital I leaves behind.
    """
    return F.translate(F.upper(F.lower(word)), "\u0307", "")


def brand_words(products: DataFrame) -> DataFrame:
    """(brand, word): each distinct brand and the word it is looked up by.

    A brand without word characters can only match a whole gap between two words,
    so it is looked up by itself.
    """
    brand = F.lower(F.regexp_replace(strip_legal_signs(F.col("brand")), r"(?U)^\s+|\s+$", ""))
    brands = products.select(brand.alias("brand")).where("brand != ''").distinct()
    words = F.regexp_extract_all("brand", F.lit(r"(?U)\w+"), F.lit(0))
    longest = F.array_max(F.transform(words, lambda w: F.struct(F.length(w), w.alias("word"))))
    return brands.select("brand", _folded(F.coalesce(longest["word"], F.col("brand"))).alias("word"))


def post_texts(submissions: DataFrame, medias: DataFrame, albums: DataFrame,
               images: DataFrame) -> DataFrame:
    """(submission_id, part, text): titles, the texts between body tags, and caption posts."""
    ship_package(submissions.sparkSession)
    key = F.col("id").alias("submission_id")
    titles = submissions.select(key, F.lit("title").alias("part"), F.col("title").alias("text"))
    bodies = submissions.where("selftext_html != ''").select(
        key, F.lit("body").alias("part"), F.explode(_text_runs("selftext_html")).alias("text"))
    captions = submission_media_stats(medias, albums, images) \
        .join(submissions.select(key), "submission_id", "left_semi") \
        .select("submission_id", F.lit("captions").alias("part"), F.col("posts").alias("text"))
    texts = titles.unionByName(bodies).unionByName(captions)
    return texts.withColumn("text", strip_legal_signs(F.col("text"))).where("text != ''")


def brand_mentions(submissions: DataFrame, medias: DataFrame, albums: DataFrame,
                   images: DataFrame, products: DataFrame) -> DataFrame:
    """(brand, submission_id, in_title, in_body, in_captions) of each brand a post names.

    A brand is named where it stands literally as a whole word, in any case; a tag
    ends a word, and no mention spans one. Overlapping brands all count.
    """
    texts = cut_lineage(post_texts(submissions, medias, albums, images))
    words = F.regexp_extract_all("text", F.lit(r"(?U)\w+|\W+"), F.lit(0))
    found = texts.select("submission_id", F.explode(F.array_distinct(F.transform(words, _folded))).alias("word"))
    candidates = found.join(brand_words(products), "word").select("submission_id", "brand").distinct()
    named = texts.join(candidates, "submission_id") \
        .where(F.regexp_like("text", whole_word_pattern(F.col("brand"))))
    return named.groupBy("brand", "submission_id").agg(
        *[F.bool_or(F.col("part") == part).alias(f"in_{part}") for part in ("title", "body", "captions")])
