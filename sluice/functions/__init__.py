"""Scalar Column -> Column functions used across the jobs.

All are built from Spark's native expressions so they stay inside whole-stage code generation;
the only Python function in the library is the staged-literal decoder in ``literals``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of dates in ERP extracts and the run ledger.
ERP_TS_FORMAT = "MM-dd-yyyy HH:mm:ss"          # aging-line extract dates
ERP_TS_FILE_FORMAT = "MM-dd-yyyy HH-mm-ss"     # account-combination extract dates
ISO_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"          # parameter table and ledger text
ISO_DATE_FORMAT = "yyyy-MM-dd"

_INTEGER = r"^-?[0-9]+$"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unwrap_ref(raw) -> Column:
    """Id from a raw reference field: a JSON number gives itself, an object its ``value`` member.

    A whole number may be written with decimals (``7.0``). Anything else (a fraction, an object
    without ``value``, list, unparsable text, null) gives null.
    """
    t = F.trim(_c(raw))

    def whole(text: Column) -> Column:
        number = F.when(text.rlike(_JSON_NUMBER), text.try_cast("decimal(38,10)"))
        return F.coalesce(F.when(text.rlike(_INTEGER), text.try_cast("bigint")),
                          F.when(number == F.floor(number), number.try_cast("bigint")))

    return F.coalesce(whole(t), F.when(t.startswith("{"), whole(F.get_json_object(t, "$.value"))))


def ref_shape(raw) -> Column:
    """Classify raw reference text: number, object_with_value, object_without_value, list or other.

    Null input stays null.
    """
    t = F.trim(_c(raw))
    keys = F.json_object_keys(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.rlike(_JSON_NUMBER), F.lit("number"))
        .when(t.startswith("{") & keys.isNotNull() & F.array_contains(keys, "value"), F.lit("object_with_value"))
        .when(t.startswith("{") & keys.isNotNull(), F.lit("object_without_value"))
        .when(t.startswith("[") & F.json_array_length(t).isNotNull(), F.lit("list"))
        .otherwise(F.lit("other"))
    )


def json_text(col) -> Column:
    """JSON text of a struct or array, null members kept; a null value becomes the text ``null``."""
    return F.coalesce(F.to_json(_c(col), {"ignoreNullFields": "false"}), F.lit("null"))


def json_string(col) -> Column:
    """JSON text of a string scalar (quoted and escaped); null becomes the text ``null``."""
    wrapped = F.to_json(F.array(_c(col)))  # '["..."]'
    return F.when(_c(col).isNull(), F.lit("null")).otherwise(wrapped.substr(F.lit(2), F.length(wrapped) - 2))


def jsonify_structs(df):
    """Every struct or map column of ``df`` as JSON text (lists and scalars are left alone)."""
    from pyspark.sql.types import MapType, StructType

    nested = {f.name: json_text(f.name) for f in df.schema.fields if isinstance(f.dataType, (StructType, MapType))}
    return df.withColumns(nested) if nested else df


def raw_json(col) -> Column:
    """Keep text that already is JSON as received; null becomes the text ``null``."""
    return F.coalesce(_c(col), F.lit("null"))


def default_field(struct_col, field: str, value) -> Column:
    """Set a null field of a non-null struct to ``value``; a null struct stays null."""
    s = _c(struct_col)
    return F.when(s.isNull(), s).otherwise(s.withField(field, F.coalesce(s.getField(field), F.lit(value))))


def parse_ts(col, fmt: str = ERP_TS_FORMAT) -> Column:
    """Text to timestamp_ntz with an explicit pattern; text that does not parse gives null.

    ``try_to_timestamp`` screens the text so ANSI mode never raises, and ``to_timestamp_ntz``
    then reads the wall-clock value without any session time zone shift.
    """
    c = _c(col)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def format_ts(col, fmt: str = ERP_TS_FORMAT) -> Column:
    return F.date_format(_c(col), fmt)


def minus_days(col, days) -> Column:
    """Subtract whole days keeping the time of day (``days`` may be a Column or an int)."""
    d = days if isinstance(days, Column) else F.lit(days)
    return _c(col) - F.make_dt_interval(d)


def plus_days(col, days) -> Column:
    d = days if isinstance(days, Column) else F.lit(days)
    return _c(col) + F.make_dt_interval(d)


def clean_message(col) -> Column:
    """Log text made safe for one SQL literal: drop escaped newlines and single quotes, ``:,`` -> ``.``."""
    c = F.replace(_c(col), F.lit("\\n"), F.lit(""))
    c = F.replace(c, F.lit("'"), F.lit(""))
    return F.replace(c, F.lit(":,"), F.lit("."))


def base_name(col) -> Column:
    return F.substring_index(_c(col), "/", -1)


def table_from_file(col) -> Column:
    """Target table of a landed file: base name minus ``.csv`` minus everything from the last ``_UCM``."""
    stem = F.regexp_replace(base_name(col), r"\.csv$", "")
    return F.regexp_replace(stem, r"^(.*)_UCM.*$", "$1")


def batch_from_file(col) -> Column:
    """Batch id of a landed file: the digits after ``_UCM``."""
    return F.regexp_extract(_c(col), r"_UCM([0-9]+)", 1).try_cast("bigint")


def chunk_from_file(col) -> Column:
    """Chunk number of a landed file: the digits after ``_UCM<batch>_``."""
    return F.regexp_extract(_c(col), r"_UCM[0-9]+_([0-9]+)", 1).try_cast("bigint")


def to_integer(col) -> Column:
    """Text or number to bigint through decimal, so ``852.0`` and `` 3`` convert; junk gives null."""
    return F.trim(_c(col).cast("string")).try_cast("decimal(38,0)").try_cast("bigint")


def strict_integer(col) -> Column:
    """Text to bigint only when it is an integer literal after trimming; anything else gives null."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def ceil_div(a, b) -> Column:
    """``ceil(a / b)`` for non-negative a and positive b, in integer arithmetic."""
    return F.call_function("div", (_c(a) + _c(b) - F.lit(1)).cast("bigint"), _c(b).cast("bigint"))


def load_mode(col) -> Column:
    """FULL when the value is exactly ``FULL``; everything else, null included, is INCR."""
    return F.when(_c(col) == F.lit("FULL"), F.lit("FULL")).otherwise(F.lit("INCR"))


def tenant_label(col) -> Column:
    """Run-report label of a tenant code or name: US, Canada, or US,Canada for both."""
    c = _c(col).cast("string")
    return (
        F.when(c.isin("1", "US"), F.lit("US"))
        .when(c.isin("2", "CANADA"), F.lit("Canada"))
        .when(c == "3", F.lit("US,Canada"))
    )


def norm_upper(col) -> Column:
    """Trimmed, upper-cased text (currencies, job names)."""
    return F.upper(F.trim(_c(col)))
