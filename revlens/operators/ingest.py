"""Landed JSON review lines: validate, type, quarantine and audit.

Each line is parsed once into a VARIANT with Spark's own JSON parser; the
JSON type of every known field is then checked with ``schema_of_variant``,
so a string ``"4"`` for a rating or ``"yes"`` for a flag is caught rather
than silently coerced. Parsing never throws: a bad line is classified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.json import whole_json
from revlens.functions.text import ASCII_SPACE

BLANK, VALID, INVALID = "blank", "valid", "invalid"

_INTEGER = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")

# Known review fields: (name, Spark type of the output column, accepted JSON types).
FIELDS = (
    ("asin", "string", "string"),
    ("reviewerID", "string", "string"),
    ("overall", "double", "number"),
    ("unixReviewTime", "bigint", "integer"),
    ("verified", "boolean", "boolean"),
    ("vote", "string", "string"),
    ("reviewText", "string", "string"),
    ("summary", "string", "string"),
    ("helpful", "array<bigint>", "integer array"),
    ("reviewTime", "string", "string"),
)

# Columns of an ingested review row, in order.
REVIEW_ROW = [
    "file_name",
    "line_no",
    "asin",
    "reviewerID",
    "overall",
    "unixReviewTime",
    "verified",
    "vote",
    "reviewText",
    "summary",
    "helpful",
]


def _shape(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


# A number that was sent as text.
NUMBER_TEXT = "^-?[0-9]{1,15}\\z"


def _type_ok(shape: Column, kind: str, doc: Column, name: str, number_texts: bool) -> Column:
    """Whether a field whose JSON type is ``shape`` may appear in a valid line."""
    absent = shape.isNull() | (shape == "VOID")
    if kind == "string":
        ok = shape == "STRING"
    elif kind == "boolean":
        ok = shape == "BOOLEAN"
    elif kind == "integer":
        ok = shape.isin(*_INTEGER)
    elif kind == "number":
        ok = F.regexp_like(shape, F.lit("^(" + "|".join(_NUMBER_PREFIXES) + ")"))
    elif kind == "integer array":
        ok = shape.isin(*[f"ARRAY<{t}>" for t in (*_INTEGER, "VOID")])
        values = F.variant_get(doc, f"$.{name}", "array<bigint>")
        ok = ok & (F.size(F.array_compact(values)) == F.size(values))
    else:
        raise ValueError(kind)
    if number_texts and kind in ("number", "integer"):
        ok = ok | ((shape == "STRING") & F.try_variant_get(doc, f"$.{name}", "string").rlike(NUMBER_TEXT))
    return absent | ok


def classify_lines(lines: DataFrame, number_texts: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Adds ``kind`` (blank, valid or invalid), ``reason`` for invalid lines
    and the parsed ``doc`` to each landed line. ``keep`` names further columns to carry along.

    Blank: empty or only ASCII whitespace. One leading U+FEFF is ignored.
    Valid: one JSON object whose known fields, when present and not null,
    have the declared JSON types; unknown fields are ignored. With
    ``number_texts``, whole numbers sent as text count as numbers.

    Each step is its own projection over named columns, so every check is
    evaluated once per line rather than repeated inside later expressions.
    """
    value = F.col("value")
    parsed = lines.select(
        *keep,
        "file_name",
        "line_no",
        "value",
        value.rlike(f"^[{ASCII_SPACE}]*\\z").alias("blank"),
        whole_json(F.regexp_replace(value, "^\ufeff", "")).alias("doc"),
    )
    doc = F.col("doc")
    shaped = parsed.select(
        "*",
        F.schema_of_variant(doc).startswith("OBJECT<").alias("is_object"),
        *[_shape(doc, name).alias(f"shape_{name}") for name, _, _ in FIELDS],
    )
    checked = shaped.select(
        *keep,
        "file_name",
        "line_no",
        "value",
        "blank",
        "doc",
        "is_object",
        *[_type_ok(F.col(f"shape_{name}"), kind, doc, name, number_texts).alias(f"ok_{name}") for name, _, kind in FIELDS],
    )
    bad_field = F.lit(None).cast("string")
    for name, _, _ in reversed(FIELDS):
        bad_field = F.when(~F.col(f"ok_{name}"), F.lit(f"wrong type: {name}")).otherwise(bad_field)
    reason = (
        F.when(F.col("blank"), F.lit(None))
        .when(doc.isNull(), F.lit("not valid JSON"))
        .when(~F.col("is_object"), F.lit("not a JSON object"))
        .otherwise(bad_field)
    )
    with_reason = checked.select(*keep, "file_name", "line_no", "value", "doc", "blank", reason.alias("reason"))
    kind = F.when(F.col("blank"), BLANK).when(F.col("reason").isNull(), VALID).otherwise(INVALID)
    return with_reason.select(*keep, "file_name", "line_no", "value", "doc", kind.alias("kind"), "reason")


def typed_fields(doc: Column) -> dict[str, Column]:
    """The review fields of a parsed line, with their declared Spark types."""
    return {
        name: F.variant_get(doc, f"$.{name}", spark_type)
        for name, spark_type, _ in FIELDS
        if name in REVIEW_ROW
    }


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its outcome, ready to store.

    Valid lines carry their typed review fields and a digest of the line;
    invalid lines keep the line as landed and the reason; blank lines keep
    only their position.
    """
    c = classify_lines(lines)
    valid = F.col("kind") == VALID
    invalid = F.col("kind") == INVALID
    typed = [F.when(valid, f).alias(n) for n, f in typed_fields(F.col("doc")).items()]
    return c.select(
        "file_name",
        "line_no",
        "kind",
        "reason",
        F.when(invalid, F.col("value")).alias("value"),
        F.when(valid, F.unhex(F.sha2(F.col("value"), 256))).alias("digest"),
        *typed,
    )


def ingested_reviews(classified: DataFrame) -> DataFrame:
    """The typed review rows of the valid lines."""
    return classified.where(F.col("kind") == VALID).select(*REVIEW_ROW)


def quarantined_lines(classified: DataFrame, with_reason: bool = False) -> DataFrame:
    """The invalid non-blank lines exactly as landed."""
    cols = ["file_name", "line_no", "value"] + (["reason"] if with_reason else [])
    return classified.where(F.col("kind") == INVALID).select(*cols)


def mended_lines(quarantined: DataFrame, resends: DataFrame) -> DataFrame:
    """The review rows of quarantined lines that can be read after all.

    A line has its own text first and then those sent again for it, by ``resent_at`` and ``resend_id``. The first that is
    valid, with whole numbers as text allowed, mends it. Lines without one are left out, and so are texts
    sent again for other lines."""
    line = ["file_name", "line_no"]
    own = quarantined.select(*line, "value", F.lit(None).cast("timestamp").alias("resent_at"), F.lit(None).cast("bigint").alias("resend_id"))
    again = resends.join(quarantined.select(*line), line, "left_semi").select(*own.columns)
    turn = ["resent_at", "resend_id"]  # NULL, the line itself, comes first
    texts = classify_lines(own.union(again), number_texts=True, keep=turn).where(F.col("kind") == VALID)
    typed = [f.alias(n) for n, f in typed_fields(F.col("doc")).items()]
    first = texts.select(*line, F.struct(*turn, *typed).alias("r")).groupBy(*line).agg(F.min("r").alias("r"))
    return first.select(*line, *(f"r.{c}" for c in REVIEW_ROW if c not in line))


def file_audit(classified: DataFrame) -> DataFrame:
    """Per landing file: total, valid, invalid and blank lines, and valid lines
    whose text already occurred earlier (earlier in the same file, or in a
    file with a smaller name).

    Repeats are counted from per-(digest, file) counts: every occurrence of
    a line text is a repeat except the first, which sits in the smallest
    file holding it. Only aggregated rows are joined, so a line text copied
    into every file costs one row per file, never one task for all copies.
    """
    counts = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("kind") == VALID).alias("valid_lines"),
        F.count_if(F.col("kind") == INVALID).alias("invalid_lines"),
        F.count_if(F.col("kind") == BLANK).alias("blank_lines"),
    )
    per_file = (
        classified.where(F.col("kind") == VALID)
        .groupBy("digest", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first = per_file.groupBy("digest").agg(F.min("file_name").alias("first_file"))
    repeats = (
        per_file.join(first, "digest")
        .select(
            "file_name",
            (F.col("n") - F.when(F.col("file_name") == F.col("first_file"), 1).otherwise(0)).alias("r"),
        )
        .groupBy("file_name")
        .agg(F.sum("r").alias("repeated_lines"))
    )
    return counts.join(repeats, "file_name", "left").select(
        "file_name",
        "total_lines",
        "valid_lines",
        "invalid_lines",
        "blank_lines",
        F.coalesce(F.col("repeated_lines"), F.lit(0)).cast("bigint").alias("repeated_lines"),
    )


_LINES = r"""
(SELECT file_name, line_no, value, v,
   CASE WHEN regexp_full_match(value, '[ \t\n\x0B\f\r]*') THEN 'blank'
        WHEN NOT coalesce(json_valid(v), false) OR json_type(v) <> 'OBJECT' THEN 'invalid'
        WHEN coalesce(json_type(v, '$.overall') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'), false)
          OR coalesce(json_type(v, '$.unixReviewTime') NOT IN ('NULL', 'BIGINT', 'UBIGINT'), false)
          OR coalesce(json_type(v, '$.verified') NOT IN ('NULL', 'BOOLEAN'), false)
          OR coalesce(json_type(v, '$.asin') NOT IN ('NULL', 'VARCHAR'), false)
          OR coalesce(json_type(v, '$.reviewerID') NOT IN ('NULL', 'VARCHAR'), false)
          OR coalesce(json_type(v, '$.reviewText') NOT IN ('NULL', 'VARCHAR'), false)
          OR coalesce(json_type(v, '$.summary') NOT IN ('NULL', 'VARCHAR'), false)
          OR coalesce(json_type(v, '$.vote') NOT IN ('NULL', 'VARCHAR'), false)
          OR coalesce(json_type(v, '$.reviewTime') NOT IN ('NULL', 'VARCHAR'), false)
          OR coalesce(json_type(v, '$.helpful') NOT IN ('NULL', 'ARRAY'), false)
          OR (json_type(v, '$.helpful') = 'ARRAY' AND NOT coalesce(list_bool_and(
                list_transform(json_extract(v, '$.helpful[*]'), lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true))
        THEN 'invalid' ELSE 'valid' END AS kind
 FROM (SELECT *, regexp_replace(value, '^' || chr(65279), '') AS v FROM review_lines))
"""

_TYPED = """file_name, line_no, json_extract_string(v, '$.asin') AS asin,
       json_extract_string(v, '$.reviewerID') AS reviewerID,
       CAST(json_extract(v, '$.overall') AS DOUBLE) AS overall,
       CAST(json_extract(v, '$.unixReviewTime') AS BIGINT) AS unixReviewTime,
       CAST(json_extract(v, '$.verified') AS BOOLEAN) AS verified,
       json_extract_string(v, '$.vote') AS vote, json_extract_string(v, '$.reviewText') AS reviewText,
       json_extract_string(v, '$.summary') AS summary,
       CAST(json_extract(v, '$.helpful') AS BIGINT[]) AS helpful"""

INGEST_REVIEW_LINES_SQL = f"""
SELECT {_TYPED}
FROM {_LINES} WHERE kind = 'valid'
"""

REVIEW_LINES_QUARANTINE_SQL = f"SELECT file_name, line_no, value FROM {_LINES} WHERE kind = 'invalid'"

REVIEW_LINES_FILE_AUDIT_SQL = f"""
WITH l AS {_LINES},
r AS (SELECT file_name, count(*) AS repeated_lines FROM (
        SELECT file_name, row_number() OVER (PARTITION BY value ORDER BY file_name, line_no) AS k
        FROM l WHERE kind = 'valid') WHERE k > 1 GROUP BY file_name)
SELECT file_name, count(*) AS total_lines, count(*) FILTER (WHERE kind = 'valid') AS valid_lines,
       count(*) FILTER (WHERE kind = 'invalid') AS invalid_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       coalesce(any_value(r.repeated_lines), 0) AS repeated_lines
FROM l LEFT JOIN r USING (file_name) GROUP BY file_name
"""

QUARANTINE_REPLAY_SQL = f"""
WITH fixed AS (
  SELECT q.file_name, q.line_no, 0 AS turn, NULL AS resent_at, 0 AS resend_id, q.value FROM ({REVIEW_LINES_QUARANTINE_SQL}) q
  UNION ALL
  SELECT file_name, line_no, 1, r.resent_at, r.resend_id, r.value
  FROM line_resends r SEMI JOIN ({REVIEW_LINES_QUARANTINE_SQL}) q USING (file_name, line_no)),
numbers AS (
  SELECT * REPLACE (regexp_replace(value, '"(overall|unixReviewTime)"( *: *)"(-?[0-9]{{1,15}})"', '"\\1"\\2\\3', 'g') AS value) FROM fixed),
valid AS (
  SELECT n.*, l.v FROM numbers n JOIN (SELECT DISTINCT value, v, kind FROM {_LINES.replace("FROM review_lines", "FROM numbers")}) l USING (value)
  WHERE kind = 'valid'),
firsts AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY turn, resent_at, resend_id) = 1)
SELECT *, 'original' AS run FROM ({INGEST_REVIEW_LINES_SQL})
UNION ALL
SELECT {_TYPED}, 'replay' FROM firsts
"""
