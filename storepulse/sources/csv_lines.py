"""Parser for the legacy regional CSV drop, delivered as raw lines (file, line_no, text).

Parsing is column expressions only (regex split outside quotes, trims, strict patterns and
``try_`` casts), so it runs vectorised inside whole-stage codegen on every executor. Every
non-skipped line ends up either as one typed row or as one quarantined line with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header line of every file of the drop.
HEADER = "store,date,sales,customers,open,promo,state_holiday,school_holiday"
FIELD_COUNT = 8

# Split on commas that are followed by an even number of double quotes (outside quotes).
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_INTEGER = r"^[+-]?[0-9]+$"
_WHOLE = r"^[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBER = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"
_FLAG = r"^[01]$"


def _normalised_text() -> F.Column:
    """The line without a trailing carriage return and without a leading byte-order mark."""
    text = F.regexp_replace(F.col("text"), "\r$", "")
    return F.regexp_replace(text, "^\ufeff", "")


def _is_null_token(col: F.Column) -> F.Column:
    return (col == "") | (col == "NA")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every line. Returns the non-skipped lines with the typed fields and
    ``reason`` (NULL for a good line). Empty, comment and header lines are skipped."""
    text = _normalised_text()
    staged = lines.select("file", "line_no", "text", text.alias("_line")).filter(
        ~(
            (F.col("_line") == "")
            | F.col("_line").startswith("#")
            | (F.col("_line") == HEADER)
        )
    )
    parts = F.transform(
        F.split(F.col("_line"), _SPLIT_OUTSIDE_QUOTES, -1),
        lambda x: F.trim(F.regexp_replace(x, '"', "")),
    )
    staged = staged.withColumn("_f", parts)
    f = [F.get("_f", F.lit(i)) for i in range(FIELD_COUNT)]  # NULL where a line is too short
    sales_digits = F.regexp_replace(f[2], ",", "")
    checks = [
        ("field_count", F.size("_f") == FIELD_COUNT),
        # numbers beyond 64 bits match the pattern but have no value
        ("store", f[0].rlike(_INTEGER) & f[0].try_cast("bigint").isNotNull()),
        ("date", f[1].rlike(_ISO_DATE) & F.try_to_date(f[1], "yyyy-MM-dd").isNotNull()),
        ("sales", _is_null_token(f[2]) | f[2].rlike(_NUMBER)),
        (
            "customers",
            _is_null_token(f[3]) | (f[3].rlike(_WHOLE) & f[3].try_cast("bigint").isNotNull()),
        ),
        ("open", f[4].rlike(_FLAG)),
        ("promo", f[5].rlike(_FLAG)),
        ("school_holiday", f[7].rlike(_FLAG)),
    ]
    reason = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(f"bad_{name}")).otherwise(reason)
    return staged.select(
        "file",
        "line_no",
        "text",
        reason.alias("reason"),
        F.when(reason.isNull(), f[0].try_cast("bigint")).alias("store"),
        F.when(reason.isNull(), F.try_to_date(f[1], "yyyy-MM-dd")).alias("date"),
        F.when(reason.isNull() & ~_is_null_token(f[2]), sales_digits.try_cast("double")).alias(
            "sales"
        ),
        F.when(reason.isNull() & ~_is_null_token(f[3]), f[3].try_cast("bigint")).alias(
            "customers"
        ),
        F.when(reason.isNull(), f[4].try_cast("int")).alias("open"),
        F.when(reason.isNull(), f[5].try_cast("int")).alias("promo"),
        F.when(reason.isNull(), f[6]).alias("state_holiday"),
        F.when(reason.isNull(), f[7].try_cast("int")).alias("school_holiday"),
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed store-day rows of the lines that parsed."""
    return parsed.filter(F.col("reason").isNull()).select(
        "file",
        "line_no",
        "store",
        "date",
        "sales",
        "customers",
        "open",
        "promo",
        "state_holiday",
        "school_holiday",
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Lines that failed, with the original text and the first failing check."""
    return parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "text", "reason")
