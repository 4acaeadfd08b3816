"""Product names: parse stored service responses, keep a name store current,
and attach names to rankings.

The product-detail service is never called from here. Its responses land as
a table (one row per request) and are turned into name records with
built-in JSON functions; the name store is an ordinary table merged by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.functions.json import whole_json
from revlens.operators import rankings
from revlens.operators.prepare import rated_reviews

# Product page address; the product id is appended.
PRODUCT_URL_PREFIX = "https://www.amazon.com/dp/"

# Name placeholders and status values of the name records.
CONNECTION_ERROR = ("connection_error", "N/A - Error de conexión")
UNEXPECTED_ERROR = ("unexpected_error", "N/A - Error inesperado")
NO_DETAILS = ("no_details", "N/A - Detalles no encontrados")
NO_TITLE = "N/A - Título no encontrado"
HTTP_ERROR_STATUS = "http_error_"
HTTP_ERROR_NAME = "N/A - Error "
SUCCESS = "success"

RECORD_COLUMNS = ["asin", "product_name", "url", "status"]


def product_url(asin: Column) -> Column:
    return F.concat(F.lit(PRODUCT_URL_PREFIX), asin)


def _shape(v: Column, path: str) -> Column:
    """JSON type of the value at ``path`` (``OBJECT<...>``, ``STRING``, ...), NULL if absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _text(v: Column, path: str) -> Column:
    """The string at ``path`` if it is a non-empty JSON string, else NULL."""
    s = F.when(_shape(v, path) == "STRING", F.variant_get(v, path, "string"))
    return F.when(s != "", s)


def parse_lookup_responses(responses: DataFrame) -> DataFrame:
    """One name record per response, by the first matching rule:

    1. transport error or timeout -> ``connection_error``;
    2. any other error, or no HTTP status -> ``unexpected_error``;
    3. a status other than 200 -> ``http_error_<code>``;
    4. no body, or a body that is not JSON -> ``connection_error``;
    5. no non-empty ``result.detail`` object -> ``no_details``;
    6. otherwise ``success``, named by ``title``, else
       ``title_excluding_variant_name``, else a placeholder.
    """
    v = whole_json(F.col("body"))
    detail = _shape(v, "$.result.detail")
    has_detail = detail.startswith("OBJECT<") & (detail != "OBJECT<>")
    ek, st = F.col("error_kind"), F.col("http_status")
    code = st.cast("string")
    rules = [
        (ek.isin("timeout", "connection"), F.lit(CONNECTION_ERROR[0]), F.lit(CONNECTION_ERROR[1])),
        (ek.isNotNull() | st.isNull(), F.lit(UNEXPECTED_ERROR[0]), F.lit(UNEXPECTED_ERROR[1])),
        (st != 200, F.concat(F.lit(HTTP_ERROR_STATUS), code), F.concat(F.lit(HTTP_ERROR_NAME), code)),
        (F.col("body").isNull() | v.isNull(), F.lit(CONNECTION_ERROR[0]), F.lit(CONNECTION_ERROR[1])),
        (~F.coalesce(has_detail, F.lit(False)), F.lit(NO_DETAILS[0]), F.lit(NO_DETAILS[1])),
    ]
    title = F.coalesce(
        _text(v, "$.result.detail.title"),
        _text(v, "$.result.detail.title_excluding_variant_name"),
        F.lit(NO_TITLE),
    )
    status, name = F.lit(SUCCESS), title
    for cond, s, n in reversed(rules):
        status = F.when(cond, s).otherwise(status)
        name = F.when(cond, n).otherwise(name)
    return responses.select(
        "request_id",
        "asin",
        "requested_at",
        name.alias("product_name"),
        product_url(F.col("asin")).alias("url"),
        status.alias("status"),
    )


def latest_parsed(responses: DataFrame) -> DataFrame:
    """Per product, the record parsed from its latest response (greatest
    ``requested_at``, then ``request_id``), with ``fetched_at`` its request time.

    ``max`` over a struct is combined inside each task first, so a product
    asked for many times never gathers in one task. Only the latest
    response of each product is parsed.
    """
    latest = responses.groupBy("asin").agg(
        F.max(F.struct("requested_at", "request_id", "http_status", "error_kind", "body")).alias("r")
    )
    parsed = parse_lookup_responses(latest.select("asin", "r.*"))
    return parsed.select("asin", "product_name", "url", "status", F.col("requested_at").alias("fetched_at"), "request_id")


def latest_cached(store: DataFrame) -> DataFrame:
    """Per product, the stored record with the latest ``fetched_at``; ties by
    the greatest (status, product_name, url)."""
    best = store.groupBy("asin").agg(
        F.max(F.struct("fetched_at", "status", "product_name", "url")).alias("r")
    )
    return best.select("asin", "r.product_name", "r.url", "r.status", "r.fetched_at")


def merge_lookups(store: DataFrame, responses: DataFrame, with_source: bool = False) -> DataFrame:
    """Upserts the latest parsed response of each product into the name store.

    One row per product in either input: the fresh record when the product
    has a response (even a failure replacing a stored success), else its
    latest stored record unchanged. Merging the same responses again
    changes nothing. ``with_source`` adds ``from_responses``.
    """
    fresh = latest_parsed(responses).drop("request_id")
    cached = latest_cached(store)
    f = fresh.select("asin", F.struct("product_name", "url", "status", "fetched_at").alias("f"))
    c = cached.select("asin", F.struct("product_name", "url", "status", "fetched_at").alias("c"))
    joined = f.join(c, "asin", "full")
    pick = F.when(F.col("f").isNotNull(), F.col("f")).otherwise(F.col("c"))
    out = joined.select("asin", pick.alias("r"), F.col("f").isNotNull().alias("from_responses"))
    cols = ["asin", "r.product_name", "r.url", "r.status", "r.fetched_at"]
    return out.select(*cols, "from_responses") if with_source else out.select(*cols)


def names_of(products: DataFrame, store: DataFrame, responses: DataFrame) -> DataFrame:
    """The merged name records of some ``products`` only; nothing else is parsed or merged."""
    wanted = products.select("asin").distinct()
    return merge_lookups(store.join(wanted, "asin", "left_semi"), responses.join(wanted, "asin", "left_semi"))


def pending_lookups(reviews: DataFrame, store: DataFrame, retry_failed: bool = False) -> DataFrame:
    """Reviewed products that still need a lookup, with their review count so
    the busiest can be looked up first.

    By default a product is pending only when the store has no record for it
    at all; stored failures are not retried. With ``retry_failed`` a product
    whose latest stored record is not a success is pending too.
    """
    per_product = rated_reviews(reviews).groupBy("asin").agg(F.count(F.lit(1)).alias("review_count"))
    if retry_failed:
        known = latest_cached(store).where(F.col("status") == SUCCESS).select("asin")
    else:
        known = store.select("asin").distinct()
    return per_product.join(known, "asin", "left_anti")


def with_product_names(
    ranked: DataFrame,
    names: DataFrame,
    order: list[Column] | None = None,
    url_prefix: str = PRODUCT_URL_PREFIX,
) -> DataFrame:
    """Adds ``product_name``, ``url`` and ``status`` to every row of a ranking.

    ``names`` must be unique on ``asin`` (a merged store is). Rows are neither
    added nor lost; a product without a record gets ``no_details`` and its
    URL. The name store is first cut down to the ranked products, so only
    as many name rows as ranked rows reach the final join.
    """
    wanted = names.select(*RECORD_COLUMNS).join(ranked.select("asin"), "asin", "left_semi")
    out = ranked.join(wanted, "asin", "left").select(
        *ranked.columns,
        F.coalesce(F.col("product_name"), F.lit(NO_DETAILS[1])).alias("product_name"),
        F.coalesce(F.col("url"), F.concat(F.lit(url_prefix), F.col("asin"))).alias("url"),
        F.coalesce(F.col("status"), F.lit(NO_DETAILS[0])).alias("status"),
    )
    return out.orderBy(*order) if order else out


def named_leaderboards(reviews: DataFrame, names: DataFrame, limit: int = 5) -> DataFrame:
    """The ``limit`` most reviewed and ``limit`` best rated products, named, as
    one table with ``board`` and ``rank`` (1 = first)."""
    rankings.check_limit(limit)
    summary = rankings.product_summary(reviews)
    boards = [
        ("top_reviewed", rankings.top_reviewed(reviews, limit=limit, summary=summary),
         [F.desc("review_count"), F.asc("asin")]),
        ("top_rated", rankings.top_rated(reviews, limit=limit, summary=summary),
         [F.desc("avg_rating"), F.desc("review_count"), F.asc("asin")]),
    ]
    parts = []
    for board, top, order in boards:
        # Each board holds at most ``limit`` rows, so one window over it is cheap.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        parts.append(ranked.withColumn("board", F.lit(board)))
    both = parts[0].unionByName(parts[1])
    named = with_product_names(both, names)
    return named.select(
        "board", "rank", "asin", "review_count", "avg_rating", "product_name", "url", "status"
    )


def lookup_status_summary(store: DataFrame, responses: DataFrame) -> DataFrame:
    """Products per status in the refreshed store, and how many of them came
    from a response rather than the old store."""
    merged = merge_lookups(store, responses, with_source=True)
    return merged.groupBy("status").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if("from_responses").alias("from_responses"),
    )


_PARSED = """
(SELECT request_id, asin, requested_at,
   CASE WHEN error_kind IN ('timeout', 'connection') THEN 'connection_error'
        WHEN error_kind IS NOT NULL OR http_status IS NULL THEN 'unexpected_error'
        WHEN http_status <> 200 THEN 'http_error_' || CAST(http_status AS VARCHAR)
        WHEN body IS NULL OR NOT json_valid(body) THEN 'connection_error'
        WHEN coalesce(json_type(body, '$.result.detail') <> 'OBJECT'
                      OR json_extract(body, '$.result.detail')::VARCHAR = '{}', true) THEN 'no_details'
        ELSE 'success' END AS status,
   CASE WHEN error_kind IN ('timeout', 'connection') THEN 'N/A - Error de conexión'
        WHEN error_kind IS NOT NULL OR http_status IS NULL THEN 'N/A - Error inesperado'
        WHEN http_status <> 200 THEN 'N/A - Error ' || CAST(http_status AS VARCHAR)
        WHEN body IS NULL OR NOT json_valid(body) THEN 'N/A - Error de conexión'
        WHEN coalesce(json_type(body, '$.result.detail') <> 'OBJECT'
                      OR json_extract(body, '$.result.detail')::VARCHAR = '{}', true)
             THEN 'N/A - Detalles no encontrados'
        ELSE coalesce(
          CASE WHEN json_type(body, '$.result.detail.title') = 'VARCHAR'
               THEN nullif(json_extract_string(body, '$.result.detail.title'), '') END,
          CASE WHEN json_type(body, '$.result.detail.title_excluding_variant_name') = 'VARCHAR'
               THEN nullif(json_extract_string(body, '$.result.detail.title_excluding_variant_name'), '') END,
          'N/A - Título no encontrado') END AS product_name,
   'https://www.amazon.com/dp/' || asin AS url
 FROM lookup_responses)
"""

PARSE_LOOKUP_RESPONSES_SQL = f"""
SELECT request_id, asin, requested_at, product_name, url, status FROM {_PARSED}
"""

_MERGED = f"""
(WITH fresh AS (
   SELECT asin, product_name, url, status, requested_at AS fetched_at FROM (
     SELECT *, row_number() OVER (PARTITION BY asin ORDER BY requested_at DESC, request_id DESC) AS k
     FROM {_PARSED}) WHERE k = 1),
 cached AS (
   SELECT asin, product_name, url, status, fetched_at FROM (
     SELECT *, row_number() OVER (PARTITION BY asin
                                  ORDER BY fetched_at DESC, status DESC, product_name DESC, url DESC) AS k
     FROM name_cache) WHERE k = 1)
 SELECT asin, f.product_name, f.url, f.status, f.fetched_at, true AS from_responses FROM fresh f
 UNION ALL
 SELECT asin, c.product_name, c.url, c.status, c.fetched_at, false FROM cached c
 WHERE asin NOT IN (SELECT asin FROM fresh))
"""

MERGE_LOOKUPS_SQL = f"SELECT asin, product_name, url, status, fetched_at FROM {_MERGED}"

LOOKUP_STATUS_SUMMARY_SQL = f"""
SELECT status, count(*) AS products, count(*) FILTER (WHERE from_responses) AS from_responses
FROM {_MERGED} GROUP BY status
"""

PENDING_LOOKUPS_SQL = """
SELECT asin, count(*) AS review_count
FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL
  AND asin NOT IN (SELECT asin FROM name_cache WHERE asin IS NOT NULL)
GROUP BY asin
"""

_TOP_REVIEWED = """
(SELECT asin, count(*) AS review_count, CAST(round(CAST(CAST(avg(overall) AS VARCHAR) AS DECIMAL(38,20)), 2)
        AS DOUBLE) AS avg_rating
 FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL GROUP BY asin)
"""

WITH_PRODUCT_NAMES_SQL = f"""
SELECT t.asin, t.review_count, t.avg_rating,
       coalesce(m.product_name, 'N/A - Detalles no encontrados') AS product_name,
       coalesce(m.url, 'https://www.amazon.com/dp/' || t.asin) AS url,
       coalesce(m.status, 'no_details') AS status
FROM (SELECT * FROM {_TOP_REVIEWED} ORDER BY review_count DESC, asin LIMIT 1000) t
LEFT JOIN {_MERGED} m USING (asin)
ORDER BY t.review_count DESC, t.asin
"""

TOP_RATED_WITH_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.avg_rating DESC, t.review_count DESC, t.asin) AS INTEGER) AS rank,
       t.asin, t.review_count, t.avg_rating,
       coalesce(m.product_name, 'N/A - Detalles no encontrados') AS product_name,
       coalesce(m.url, 'https://www.amazon.com/dp/' || t.asin) AS url,
       coalesce(m.status, 'no_details') AS status
FROM (SELECT * FROM {_TOP_REVIEWED} WHERE review_count >= 10
      ORDER BY avg_rating DESC, review_count DESC, asin LIMIT 1000) t
LEFT JOIN {_MERGED} m USING (asin)
"""

NAMED_LEADERBOARDS_SQL = f"""
WITH b AS (
  SELECT 'top_reviewed' AS board, CAST(row_number() OVER (ORDER BY review_count DESC, asin) AS INTEGER) AS rank,
         asin, review_count, avg_rating
  FROM (SELECT * FROM {_TOP_REVIEWED} ORDER BY review_count DESC, asin LIMIT 5)
  UNION ALL
  SELECT 'top_rated', CAST(row_number() OVER (ORDER BY avg_rating DESC, review_count DESC, asin) AS INTEGER),
         asin, review_count, avg_rating
  FROM (SELECT * FROM {_TOP_REVIEWED} WHERE review_count >= 10
        ORDER BY avg_rating DESC, review_count DESC, asin LIMIT 5))
SELECT b.board, b.rank, b.asin, b.review_count, b.avg_rating,
       coalesce(m.product_name, 'N/A - Detalles no encontrados') AS product_name,
       coalesce(m.url, 'https://www.amazon.com/dp/' || b.asin) AS url,
       coalesce(m.status, 'no_details') AS status
FROM b LEFT JOIN {_MERGED} m USING (asin)
"""
