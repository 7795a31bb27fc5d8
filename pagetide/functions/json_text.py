"""Strict parsing of untrusted JSON using only built-in Spark functions.

Spark's parser stops after the first value and ignores any trailing content. To detect such
content, the input is wrapped in an array and followed by a sentinel. The sentinel is parsed
as the second element only if the input was exactly one JSON value.
"""

import json
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pagetide.plans.lineage import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ERROR_FIELD = "_error"
_SENTINEL_FIELD = "_seal"
# Random, so that input cannot forge the sentinel or inject a second items array.
_SENTINEL_VALUE = secrets.randbits(63)
_ITEMS_FIELD = f"items_{_SENTINEL_VALUE}"
_SENTINEL_JSON = json.dumps({_SENTINEL_FIELD: _SENTINEL_VALUE}, separators=(",", ":"))


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. Never returns null."""
    return F.get(
        F.from_json(_wrap_with_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_SENTINEL_JSON)


def with_json_object(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into the struct ``output_col``; null if not a JSON object.

    A field with a type mismatch becomes null without affecting the others. Only input that does
    not match the schema is parsed again, to distinguish type mismatches from syntax errors.
    """
    item_schema = StructType([*schema.fields, StructField(_SENTINEL_FIELD, LongType())])
    envelope_schema = (
        StructType()
        .add(_ITEMS_FIELD, ArrayType(item_schema))
        .add(_ERROR_FIELD, StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit(f'{{"{_ITEMS_FIELD}":'), _wrap_with_sentinel(text), F.lit("}")),
        envelope_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _ERROR_FIELD},
    )
    items = F.col("_parsed")[_ITEMS_FIELD]
    matches_schema = F.col("_parsed")[_ERROR_FIELD].isNull()
    is_valid = F.when(
        matches_schema, F.get(items, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE
    ).otherwise(is_json(text))
    # Variants reject objects with duplicate keys, which can fail the entire parse.
    fallback = F.from_json(
        text, _mask_variant_fields(item_schema), _STRICT_JSON_OPTIONS
    ).cast(item_schema)
    parsed_object = F.coalesce(
        F.get(items, 0), F.when(text.rlike(r"\A\s*\{"), fallback)
    )
    new_columns = {output_col: F.when(is_valid, parsed_object)}
    return evaluate_once(evaluate_once(df, _parsed=parsed), **new_columns).drop(
        "_parsed"
    )


def with_json_variant(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse schemaless JSON into the variant ``output_col``; null unless ``text`` is one value."""
    sentinel = F.try_variant_get("_parsed", f"$[1].{_SENTINEL_FIELD}", "bigint")
    new_columns = {
        output_col: F.when(
            sentinel == _SENTINEL_VALUE, F.variant_get("_parsed", "$[0]", "variant")
        )
    }
    parsed_df = evaluate_once(df, _parsed=F.try_parse_json(_wrap_with_sentinel(text)))
    return evaluate_once(parsed_df, **new_columns).drop("_parsed")


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for non-numeric text, decimals and overflow."""
    return F.when(text.rlike(r"\A-?\d+\z"), text.try_cast("bigint"))


def string_value(variant: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f",{_SENTINEL_JSON}]"))


def _mask_variant_fields(schema: StructType) -> StructType:
    """Copy ``schema``, renaming fields that contain variants so they never match an input key."""
    masked_schema = StructType()
    for field in schema:
        if isinstance(field.dataType, StructType):
            masked_schema.add(field.name, _mask_variant_fields(field.dataType))
        elif "variant" in field.dataType.simpleString():
            masked_schema.add(f"{field.name}_{_SENTINEL_VALUE}", field.dataType)
        else:
            masked_schema.add(field)
    return masked_schema
