"""Profile the fields and JSON types in the log to detect schema drift in the feed."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_text import with_json_variant
from pagetide.ingest.events import INGESTED_FIELDS, payload_text
from pagetide.plans.lineage import evaluate_once, materialize
from pagetide.session import with_settings

# Maps a variant's top-level type name to its JSON type. All unlisted types are numeric.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def profile_fields(records: DataFrame) -> DataFrame:
    """Return record counts and first and last log times per field path and JSON type, at any depth.

    Nearly all records share a few schemas, so records are counted per schema and only one
    sample of each schema is flattened.
    """
    level = _explode_members(
        _group_by_shape(records).withColumn("field_path", F.lit(None).cast("string"))
    )
    levels = [level]
    while not (objects := level.where(F.col("json_type") == "object")).isEmpty():
        level = _explode_members(objects)
        levels.append(level)
    return (
        reduce(DataFrame.unionByName, levels)
        .drop("value")
        # A field name containing a dot can produce duplicate paths within one record.
        .distinct()
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
        )
        .withColumn("read_by_ingest", F.col("field_path").isin(*INGESTED_FIELDS))
    )


def _group_by_shape(records: DataFrame) -> DataFrame:
    """Return one row per distinct object schema, with a sample payload as ``value``."""
    # Duplicate keys are valid JSON; the last value is used.
    with with_settings(
        records.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed = with_json_variant(records, payload_text(), "value")
        return materialize(
            evaluate_once(parsed, shape=F.schema_of_variant("value"))
            .where(F.col("shape").startswith("OBJECT"))
            .groupBy("shape")
            .agg(
                F.any_value("value").alias("value"),
                F.count("*").alias("records"),
                F.min("logged_at").alias("first_logged_at"),
                F.max("logged_at").alias("last_logged_at"),
            )
        )


def _explode_members(objects: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per direct member."""
    members = objects.select(
        *(column for column in objects.columns if column != "value"),
        F.explode(F.col("value").cast("map<string,variant>")).alias("name", "value"),
    )
    metadata_columns = {
        "field_path": F.concat_ws(".", "field_path", "name"),
        "json_type": _json_type(F.col("value")),
    }
    return materialize(members.withColumns(metadata_columns).drop("name"))


def _json_type(value: Column) -> Column:
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(F.try_element_at(type_map, variant_type), F.lit("number"))
