"""Column expressions that read one delivered CSV line into typed fields.

Dialect: ``;`` separates fields, ``"`` quotes, a doubled quote inside quotes
is one quote, an unquoted empty field is NULL and a quoted empty field is the
empty string.  A quote may open anywhere in a field, so a line with an odd
number of quote characters leaves a quote open.  Each line is one record.

Everything here is built from Spark string functions, so a delivery of any
size is parsed by the executors in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A separator outside quotes is followed by an even number of quote characters.
SEPARATOR_OUTSIDE_QUOTES = r';(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
# One quoted section: its content keeps doubled quotes until the final replace.
QUOTED_SECTION = r'"((?:[^"]|"")*+)"'
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

REASON_OPEN_QUOTE = "unterminated_quote"
REASON_FIELD_COUNT = "field_count"
REASON_TOO_LONG = "too_long"
REASON_BAD_NUMBER = "bad_number"
REASON_BAD_DATE = "bad_date"


@dataclass(frozen=True)
class Field:
    """A target column bound by position: ``kind`` is text, long or date."""

    name: str
    kind: str = "text"
    max_length: int | None = None


# Target columns of each delivered file, in position order.
FEED_FIELDS: dict[str, list[Field]] = {
    "stores.csv": [Field("plant", "text", 4), Field("txt")],
    "promo_types.csv": [Field("promo_type", "text", 4), Field("text")],
    "promos.csv": [Field("promo_id"), Field("promo_name", "text", 20),
                   Field("promo_type", "text", 4), Field("material", "long"),
                   Field("promo_size", "long")],
    "coupons.csv": [Field("plant", "text", 4), Field("calday", "date"),
                    Field("coupon_num", "text", 20), Field("coupon_promo"),
                    Field("material", "long"), Field("billnum", "long")],
}

FEED_TABLES = {"stores.csv": "stores", "promo_types.csv": "promo_types",
               "promos.csv": "promos", "coupons.csv": "coupons"}


def open_quote(line: Column) -> Column:
    """True when a quote is left open at the end of the line."""
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    return (quotes % 2) == 1


def split_fields(line: Column) -> Column:
    """Raw fields of a line, quotes still in place; an empty line is one
    empty field."""
    return F.split(F.coalesce(line, F.lit("")), SEPARATOR_OUTSIDE_QUOTES, -1)


def field_value(raw: Column) -> Column:
    """Text of a raw field: NULL when empty and unquoted, quotes removed and
    doubled quotes made single otherwise."""
    unquoted = F.replace(F.regexp_replace(raw, QUOTED_SECTION, "$1"), F.lit('""'), F.lit('"'))
    return F.when(raw != "", unquoted)


def _field_problem(value: Column, spec: Field) -> Column:
    if spec.kind == "long":
        trimmed = F.trim(value)
        ok = trimmed.rlike(WHOLE_NUMBER) & trimmed.try_cast("bigint").isNotNull()
        return F.when(value.isNotNull() & ~ok, F.lit(REASON_BAD_NUMBER))
    if spec.kind == "date":
        ok = value.rlike(ISO_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
        return F.when(value.isNotNull() & ~ok, F.lit(REASON_BAD_DATE))
    if spec.max_length is not None:
        return F.when(F.length(value) > spec.max_length, F.lit(REASON_TOO_LONG))
    return F.lit(None).cast("string")


def _typed(value: Column, spec: Field) -> Column:
    if spec.kind == "long":
        return F.trim(value).try_cast("bigint")
    if spec.kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    return value


def parse_lines(lines, fields: list[Field], line_col: str = "line"):
    """Add the typed target columns and ``reason`` (NULL for a good line) to
    a frame of raw lines.

    The reason is ``unterminated_quote`` for an open quote, else
    ``field_count`` for a wrong number of fields, else the first failing
    field in column order: ``too_long``, ``bad_number`` or ``bad_date``.
    """
    raw = split_fields(F.col(line_col))
    staged = lines.withColumn("_raw", raw)
    values = [field_value(F.get(F.col("_raw"), i)) for i in range(len(fields))]
    problems = [_field_problem(v, spec) for v, spec in zip(values, fields)]
    reason = (F.when(open_quote(F.col(line_col)), F.lit(REASON_OPEN_QUOTE))
               .when(F.size(F.col("_raw")) != len(fields), F.lit(REASON_FIELD_COUNT))
               .otherwise(F.coalesce(*problems, F.lit(None).cast("string"))))
    typed = [_typed(v, spec).alias(spec.name) for v, spec in zip(values, fields)]
    return staged.select("*", *typed, reason.alias("reason")).drop("_raw")


def without_header(lines):
    """Drop the first line (lowest ``line_no``) of each file."""
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("_header_no"))
    # One row per delivered file, so the lines stay where they are.
    return (lines.join(F.broadcast(first), "file_name")
                 .where(F.col("line_no") != F.col("_header_no"))
                 .drop("_header_no"))
