"""DuckDB statements of query results, keyed by query name.

Each statement runs over views named like the stored tables and states what the
Spark job of the same name returns; the tests compare the two.
"""

from __future__ import annotations

from kiltie.operators import catalog as C
from kiltie.operators import links as L
from kiltie.sources import responses as S

ORACLE_SQL = {
    "submission_bodies": L.SUBMISSION_BODIES_SQL,
    "media_links": L.MEDIA_LINKS_SQL,
    "pending_medias": L.PENDING_MEDIAS_SQL,
    "category_filter": C.CATEGORY_FILTER_SQL,
    "brand_filter": C.BRAND_FILTER_SQL,
    "first_per_product": C.FIRST_PER_PRODUCT_SQL,
    "strip_legal_signs": C.STRIP_LEGAL_SIGNS_SQL,
    "dedupe_responses": S.DEDUPE_RESPONSES_SQL,
}
