"""JSON Lines serialization. Each record is an object keyed by column name, or an array of values in column order.

Timestamps are encoded as epoch seconds. Decoding is stricter than Spark's built-in JSON reader, which accepts
quoted numbers, treats missing fields as null, and ignores trailing content after the first value.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from alongside.functions.times import from_epoch_seconds, to_epoch_seconds
from alongside.schemas import LONG, REAL, TEXT, TIME

LINE_FORMATS = ("object", "array")

# Matches text made up only of valid JSON tokens: whitespace, punctuation, strings, numbers and literals.
_JSON_TOKENS = (
    r"\A(?:[ \t\r\n\[\]{}:,]"
    r'|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
    r"|true|false|null)*+\z"
)
# Valid timestamp range in epoch seconds (years 1 to 9999).
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def encode_line(schema: StructType, line_format: str) -> Column:
    """Serialize the columns of `schema` as one JSON line. Doubles are encoded losslessly."""
    values = [_encode_json_field(field) for field in schema]
    if line_format == "array":
        return F.concat(F.lit("["), F.concat_ws(",", *values), F.lit("]"))
    if line_format == "object":
        members = [
            F.concat(F.lit(f'"{name}":'), value)
            for name, value in zip(schema.names, values)
        ]
        return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    raise ValueError(f"the form must be one of {LINE_FORMATS}, not {line_format!r}")


def decode_lines(lines_df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Decode `json_col` in either line format, adding `status` and the columns of `schema`.

    The status is the first match among 'malformed' (invalid JSON), 'bad_shape' (fields do not exactly match
    the schema), 'bad_type', 'out_of_range' (a timestamp outside the years 1 to 9999) and 'ok'. The decoded
    columns are null unless the status is 'ok'.
    """
    line = F.col(json_col)
    members = F.col("_members")
    elements = F.col("_elements")
    parsed_df = lines_df.withColumn("_value", _parse(line)).withColumns(
        {
            "_members": F.col("_value").try_cast("map<string, variant>"),
            "_elements": F.col("_value").try_cast("array<variant>"),
        }
    )
    variants_df = parsed_df.withColumns(
        {
            name: F.coalesce(members[name], F.get(elements, index))
            for index, name in enumerate(schema.names)
        }
    )
    field_count = F.when(members.isNotNull(), F.size(members)).otherwise(
        F.size(elements)
    )
    has_valid_shape = _all_of(
        field_count == len(schema), *map(F.isnotnull, schema.names)
    )
    timestamps = [
        F.col(field.name).try_cast("double")
        for field in schema
        if field.dataType == TIME
    ]
    status = (
        F.when(F.col("_value").isNull(), _parse_failure_status(line, schema))
        .when(~has_valid_shape, "bad_shape")
        .when(~_all_of(*map(_has_type, schema)), "bad_type")
        .when(
            ~_all_of(*[ts.between(_FIRST_SECOND, _LAST_SECOND) for ts in timestamps]),
            "out_of_range",
        )
        .otherwise("ok")
    )
    values = [
        F.when(F.col("status") == "ok", _try_cast_field(field)).alias(field.name)
        for field in schema
    ]
    return variants_df.withColumn("status", status).select(
        *lines_df.columns, "status", *values
    )


def write_json_lines(df: DataFrame, path: str, line_format: str) -> None:
    """Write `df` to a new folder of UTF-8 files with one JSON line per row."""
    df.select(encode_line(df.schema, line_format)).write.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of JSON Lines files. A line that does not match the schema fails the job at execution time."""
    decoded_df = decode_lines(spark.read.text(path).toDF("_line"), "_line", schema)
    error_message = F.concat(F.col("status"), F.lit(" line: "), F.col("_line"))
    record = F.when(F.col("status") == "ok", F.struct(schema.names)).otherwise(
        F.raise_error(error_message)
    )
    return decoded_df.select(F.inline(F.array(record)))


def _parse(line: Column) -> Column:
    """Parse a line as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser stops after the first value. To detect trailing content, the line is wrapped in an array with
    its own hash appended as a sentinel, which is the second element only if nothing else follows the value.
    """
    sentinel = F.xxhash64(line)
    pair = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return F.when(
        F.try_variant_get(pair, "$[1]", "long") == sentinel,
        F.try_variant_get(pair, "$[0]", "variant"),
    )


def _parse_failure_status(line: Column, schema: StructType) -> Column:
    """Classify a line rejected by `_parse`. It is still valid JSON if its only problem is a duplicate key.

    Spark's lenient parser accepts duplicate keys, so it validates the structure. The line is wrapped in both an
    array and an object, since trailing content cannot close both. A regex validates the individual tokens.
    """
    parses_in_array = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    parses_in_object = F.json_object_keys(
        F.concat(F.lit('{"":'), line, F.lit("}"))
    ).isNotNull()
    has_expected_keys = F.sort_array(F.json_object_keys(line)) == F.lit(
        sorted(schema.names)
    )
    has_valid_shape = has_expected_keys | (F.json_array_length(line) == len(schema))
    error_status = F.when(has_valid_shape, "bad_type").otherwise("bad_shape")
    return F.when(
        parses_in_array & parses_in_object & line.rlike(_JSON_TOKENS), error_status
    ).otherwise("malformed")


def _all_of(*conditions: Column) -> Column:
    return functools.reduce(operator.and_, conditions, F.lit(True))


def _has_type(field: StructField) -> Column:
    allowed_types = {TEXT: ["STRING"], LONG: ["BIGINT"]}.get(
        field.dataType, ["BIGINT", "DECIMAL", "DOUBLE"]
    )
    variant_type = F.substring_index(F.schema_of_variant(field.name), "(", 1)
    return variant_type.isin(
        [*allowed_types, "VOID"] if field.nullable else allowed_types
    )


def _try_cast_field(field: StructField) -> Column:
    if field.dataType == TIME:
        return from_epoch_seconds(F.col(field.name).try_cast("double"))
    return F.col(field.name).try_cast(field.dataType)


def _encode_json_field(field: StructField) -> Column:
    value = (
        to_epoch_seconds(field.name) if field.dataType == TIME else F.col(field.name)
    )
    if field.dataType == TEXT:
        encoded = F.to_json(value.cast("variant"))
    elif field.dataType == REAL:
        # Without an exponent, negative zero would be parsed back as a decimal and lose its sign.
        encoded = F.regexp_replace(value.cast("string"), r"^-0\.0$", "-0.0E0")
    else:
        encoded = value.cast("string")
    return F.coalesce(encoded, F.lit("null"))
