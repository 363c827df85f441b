"""Named views for ad-hoc SQL, and the whole profiling report in one job.

`register_views` exposes the stored tables and the three roll-up views to
`spark.sql`, which takes named parameters (`:name`) bound with `args=`.
`profile_report` writes the roll-up once and runs every profiling, coverage,
top-k and data-quality report over the stored tables, one output row per
report row, so no report is gathered into one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiltie.operators import reports as P
from kiltie.operators import rollups as U

ROLLUP_VIEWS = ("album_posts", "media_rollups", "rollups")


def register_views(spark: SparkSession, tables: dict[str, DataFrame],
                   sep: str = U.NEWLINE) -> list[str]:
    """Register each table and the roll-up views as temporary views; their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    s, m, a, i = (tables[n] for n in ("submissions", "medias", "albums", "images"))
    U.album_posts(a, i, sep).createOrReplaceTempView("album_posts")
    U.media_rollups(m, a, i, sep).createOrReplaceTempView("media_rollups")
    U.rollups(s, m, a, i, sep).createOrReplaceTempView("rollups")
    return list(tables) + list(ROLLUP_VIEWS)


def sql(spark: SparkSession, statement: str, **params) -> DataFrame:
    """Run a statement over the registered views with named parameters."""
    return spark.sql(statement, args=params or None)


def view_sizes(spark: SparkSession, names: tuple[str, ...] = (
        "submissions", "medias", "albums", "images", "searches", "products") + ROLLUP_VIEWS
) -> DataFrame:
    """(view_name, n_rows) of each registered view, by parameterised SQL."""
    parts = [sql(spark, f"select :name as view_name, count(*) as n_rows from {name}", name=name)
             for name in names]
    return reduce(DataFrame.unionByName, parts)


def _rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("report"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))


def profile_report(spark: SparkSession, submissions: DataFrame, medias: DataFrame,
                   albums: DataFrame, images: DataFrame, rollup_path: str,
                   k: int = 20, sep: str = U.NEWLINE) -> DataFrame:
    """(report, row): every notebook report, each row as JSON text."""
    s, m, a, i = submissions, medias, albums, images
    U.write_rollups(U.rollups(s, m, a, i, sep), rollup_path)
    rolled = spark.read.parquet(rollup_path)
    reports = {
        "corpus_counts": P.corpus_counts(s, a, i),
        "query_yield": P.query_yield(s),
        "media_coverage": P.media_coverage(s, m),
        "media_frequencies": P.media_frequencies(m),
        "direct_link_counts": P.direct_link_counts(m),
        "media_by_type": P.media_by_type(m),
        "album_size_frequencies": P.album_size_frequencies(i),
        "orphan_image_count": P.orphan_image_count(i),
        "popularity_ranges": P.popularity_ranges(s),
        "comment_frequencies": P.comment_frequencies(s),
        "post_coverage": P.post_coverage(s),
        "image_description_coverage": P.image_description_coverage(i),
        "captioned_album_coverage": P.captioned_album_coverage(s, m, i),
        "album_description_coverage": P.album_description_coverage(a),
        "distinct_album_descriptions": P.distinct_album_descriptions(a),
        "top_authors": P.top_authors(s, k),
        "top_by_upvotes": P.top_by_upvotes(s, m, a, i, k, sep, rolled=rolled),
        "top_by_comments": P.top_by_comments(s, m, a, i, k, sep, rolled=rolled),
        "mimetype_counts": P.mimetype_counts(i),
        "unexpected_mimetypes": P.unexpected_mimetypes(i),
        "irregular_links": P.irregular_links(m),
        "submission_domain_checks": P.submission_domain_checks(s),
        "album_domain_checks": P.album_domain_checks(a),
    }
    return reduce(DataFrame.unionByName, [_rows(n, df) for n, df in reports.items()])
