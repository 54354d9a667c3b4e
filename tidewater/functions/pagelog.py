"""Page-view messages: decode JSON bodies into typed rows and encode rows back to JSON.

A body is decodable when it is one JSON object whose ``time`` holds an integer (or a string of
one), whose ``price`` is a number or a numeric string, and whose other known fields are strings
or null. Field names match regardless of case and unknown fields are ignored. Anything else gets
a short reason instead of failing the job, so bad messages can be set aside.

The object is read as ``map<string, variant>``, so that names can be matched ignoring case and unknown
names may repeat; ``schema_of_variant`` tells a JSON number from a JSON string. All of it is JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .timewin import millis_to_timestamp

# JSON field names of a page view, in the order of the canonical encoding (alphabetical).
PAGE_LOG_FIELDS = ["appType", "pageName", "price", "province", "sex", "time"]
# Known string fields and the output column each one fills.
STRING_FIELDS = {"appType": "app_type", "pageName": "page_name", "province": "province", "sex": "sex"}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Variant type names of JSON numbers.
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_TYPES = ["FLOAT", "DOUBLE"]
# A signed decimal integer, digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# A plain decimal number, optionally with an exponent; no blanks, no NaN or Infinity.
NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _is_number_type(type_name: Column) -> Column:
    return type_name.isin(_INTEGER_TYPES + _FLOAT_TYPES) | type_name.startswith("DECIMAL")


def _is_null_or_missing(type_name: Column) -> Column:
    return type_name.isNull() | (type_name == F.lit("VOID"))


def _typed_fields(raw: dict[str, Column], kind: dict[str, Column]) -> dict[str, Column]:
    """The known fields as typed values: ``event_time_ms``, ``price`` and the string fields."""
    time_text = raw["time"].cast("string")
    price_text = raw["price"].cast("string")
    typed = {
        "event_time_ms": F.when(kind["time"].isin([*_INTEGER_TYPES, "STRING"]) & time_text.rlike(INTEGER_TEXT), time_text.try_cast("bigint")),
        "price": F.when(_is_number_type(kind["price"]), F.try_variant_get(raw["price"], "$", "double")).when(
            (kind["price"] == F.lit("STRING")) & price_text.rlike(NUMBER_TEXT), price_text.try_cast("double")
        ),
    }
    for name, out in STRING_FIELDS.items():
        typed[out] = F.when(kind[name] == F.lit("STRING"), raw[name].cast("string"))
    return typed


def _decoded_struct(
    value: Column, fields: Column, kind: dict[str, Column], count: dict[str, Column], typed: dict[str, Column]
) -> Column:
    duplicated = F.lit(False)
    for name in PAGE_LOG_FIELDS:
        duplicated = duplicated | (count[name] > F.lit(1))
    price = typed["price"]
    price_ok = _is_null_or_missing(kind["price"]) | (
        price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    )
    strings_ok = F.lit(True)
    for name in STRING_FIELDS:
        strings_ok = strings_ok & (_is_null_or_missing(kind[name]) | (kind[name] == F.lit("STRING")))

    reason = (
        F.when(value.isNull(), F.lit("null value"))
        .when(value == F.lit(""), F.lit("empty value"))
        .when(fields.isNull() & F.try_parse_json(F.concat(F.lit("["), value, F.lit("]"))).isNull(), F.lit("not valid json"))
        .when(fields.isNull(), F.lit("not a json object"))
        .when(duplicated, F.lit("field given twice"))
        .when(_is_null_or_missing(kind["time"]), F.lit("missing time"))
        .when(typed["event_time_ms"].isNull(), F.lit("time not a 64-bit integer"))
        .when(~price_ok, F.lit("price not a number"))
        .when(~strings_ok, F.lit("field of wrong type"))
    )
    return F.struct(
        *[typed[out].alias(out) for out in STRING_FIELDS.values()],
        price.alias("price"),
        typed["event_time_ms"].alias("event_time_ms"),
        reason.alias("reject_reason"),
    )


def with_decoded_page_view(df: DataFrame, value_col: str = "value", out_col: str = "decoded") -> DataFrame:
    """Add ``out_col``: the decoded fields and ``reject_reason`` (null when the body is decodable).

    Fields: ``app_type``, ``page_name``, ``price``, ``province``, ``sex`` (as written, blanks and case
    kept) and ``event_time_ms`` (the ``time`` field). Each step is computed once per row.

    The body is parsed once; field names are lower-cased once and the known fields gathered
    into a map (a known name given twice in different case is a reject, detected before the
    map is built; unknown fields are ignored whatever their names); each known field is then
    one map lookup. Successive projections keep these steps apart, because merging them would
    repeat the expensive parts, and a filter on the result is evaluated on the finished struct.
    Works on batch and streaming frames.
    """
    # The parser stops behind the first value. As the only element of an array, a body shows text behind it,
    # unless it closes the array itself; such a body cannot be the only field of an object as well.
    value = F.col(value_col)
    in_array = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,variant>>", _STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "map<string,map<string,variant>>", _STRICT_JSON)
    staged = df.withColumn("_pv_alone", in_array)
    alone = (F.size("_pv_alone") == 1) & F.when(F.contains(value, F.lit("]")), F.coalesce(F.size(in_object) == 1, F.lit(False))).otherwise(True)
    staged = staged.withColumn("_pv_object", F.when(alone, F.get("_pv_alone", 0)))
    staged = staged.withColumns(
        {
            "_pv_names": F.transform(F.map_keys("_pv_object"), lambda k: F.lower(k)),
            "_pv_values": F.map_values("_pv_object"),
        }
    )
    known = [F.lit(n.lower()) for n in PAGE_LOG_FIELDS]
    staged = staged.withColumn(
        "_pv_known", F.filter(F.arrays_zip("_pv_names", "_pv_values"), lambda e: e["_pv_names"].isin(known))
    )
    staged = staged.withColumn("_pv_known_names", F.transform("_pv_known", lambda e: e["_pv_names"]))
    staged = staged.withColumn(
        "_pv_twice", F.coalesce(F.size(F.array_distinct("_pv_known_names")) < F.size("_pv_known_names"), F.lit(False))
    )
    staged = staged.withColumn("_pv_fields", F.when(~F.col("_pv_twice"), F.map_from_entries("_pv_known")))
    staged = staged.withColumns({f"_pv_raw_{n}": F.col("_pv_fields").getItem(n.lower()) for n in PAGE_LOG_FIELDS})
    staged = staged.withColumns({f"_pv_kind_{n}": F.schema_of_variant(F.col(f"_pv_raw_{n}")) for n in PAGE_LOG_FIELDS})
    kind = {n: F.col(f"_pv_kind_{n}") for n in PAGE_LOG_FIELDS}
    typed = _typed_fields({n: F.col(f"_pv_raw_{n}") for n in PAGE_LOG_FIELDS}, kind)
    staged = staged.withColumns({f"_pv_typed_{out}": column for out, column in typed.items()})
    twice = F.when(F.col("_pv_twice"), F.lit(2)).otherwise(F.lit(1))
    decoded = _decoded_struct(
        F.col(value_col),
        F.col("_pv_object"),
        kind,
        {n: twice for n in PAGE_LOG_FIELDS},
        {out: F.col(f"_pv_typed_{out}") for out in typed},
    )
    kept = [c for c in staged.columns if not c.startswith("_pv_")]
    # A one-element explode is a generator: filters on the decoded fields stay above it instead
    # of being pushed down with the whole decoding inlined into them.
    return staged.select(*kept, F.explode(F.array(decoded)).alias(out_col))


def encode_page_view(
    app_type: Column | str = "app_type",
    page_name: Column | str = "page_name",
    price: Column | str = "price",
    province: Column | str = "province",
    sex: Column | str = "sex",
    event_time_ms: Column | str = "event_time_ms",
) -> Column:
    """Canonical JSON of a page view: fields alphabetical, null fields left out, no spaces."""

    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x

    return F.to_json(
        F.struct(
            c(app_type).alias("appType"),
            c(page_name).alias("pageName"),
            c(price).alias("price"),
            c(province).alias("province"),
            c(sex).alias("sex"),
            c(event_time_ms).alias("time"),
        ),
        {"ignoreNullFields": "true"},
    )


def page_view_columns(decoded: Column | str = "decoded") -> list[Column]:
    """Flat output columns of a decoded page view, with its event instant."""
    d = F.col(decoded) if isinstance(decoded, str) else decoded
    return [
        d["app_type"].alias("app_type"),
        d["page_name"].alias("page_name"),
        d["price"].alias("price"),
        d["province"].alias("province"),
        d["sex"].alias("sex"),
        d["event_time_ms"].alias("event_time_ms"),
        millis_to_timestamp(d["event_time_ms"]).alias("event_ts"),
    ]
