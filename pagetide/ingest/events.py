"""Turn payloads into typed events. The same functions serve batch jobs and streams."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructType,
    VariantType,
)

from pagetide.functions.clock import hour_of, is_valid_timestamp, parse_instant
from pagetide.functions.json_text import string_value, whole_number, with_json_object
from pagetide.operators.ranking import last_per_key
from pagetide.plans.lineage import evaluate_once
from pagetide.schemas import LOG_ORDER, PAGE_KEY

# A kind of field: the type in which it is read from JSON, and how that becomes its value.
FieldType = tuple[DataType, Callable[[Column], Column]]

TEXT: FieldType = (StringType(), lambda raw: raw)
STRING: FieldType = (VariantType(), string_value)
STRINGS: FieldType = (
    ArrayType(VariantType()),
    lambda raw: F.transform(raw, string_value),
)
INTEGER: FieldType = (StringType(), whole_number)
BOOLEAN: FieldType = (BooleanType(), lambda raw: raw)
INSTANT: FieldType = (StringType(), parse_instant)

# The declared schema of a page-creation event. TEXT takes a number as its digits; STRING does not.
EVENT_FIELDS: dict[str, FieldType] = {
    "$schema": TEXT,
    "meta.uri": TEXT,
    "meta.request_id": TEXT,
    "meta.id": STRING,
    "meta.dt": INSTANT,
    "meta.domain": TEXT,
    "meta.stream": TEXT,
    "meta.topic": TEXT,
    "meta.partition": INTEGER,
    "meta.offset": INTEGER,
    "database": TEXT,
    "page_id": INTEGER,
    "page_title": TEXT,
    "page_namespace": INTEGER,
    "rev_id": INTEGER,
    "rev_timestamp": INSTANT,
    "rev_sha1": TEXT,
    "rev_minor_edit": BOOLEAN,
    "rev_len": INTEGER,
    "rev_content_model": TEXT,
    "rev_content_format": TEXT,
    "performer.user_text": TEXT,
    "performer.user_groups": STRINGS,
    "performer.user_is_bot": BOOLEAN,
    "performer.user_id": INTEGER,
    "performer.user_registration_dt": INSTANT,
    "performer.user_edit_count": INTEGER,
    "page_is_redirect": BOOLEAN,
    "comment": STRING,
    "parsedcomment": TEXT,
    "dt": INSTANT,
    "rev_slots.main.rev_slot_content_model": TEXT,
    "rev_slots.main.rev_slot_sha1": TEXT,
    "rev_slots.main.rev_slot_size": INTEGER,
    "rev_slots.main.rev_slot_origin_rev_id": INTEGER,
}

# The fields from which a page is made.
INGESTED_FIELDS = (
    "meta.domain",
    "meta.id",
    "page_id",
    "page_title",
    "rev_timestamp",
    "performer.user_id",
    "performer.user_text",
    "performer.user_is_bot",
)

_STRINGIFIED_JSON_PATTERN = r"\A(?:[\[{]|true\z|false\z)"


def payload_text() -> Column:
    """A log record's payload as text; null if it is not UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def with_event(
    rows: DataFrame, paths: Collection[str], text: Column | None = None
) -> DataFrame:
    """Parse the declared fields at ``paths`` out of ``text``, by default the payload.

    Adds the struct ``event``, which is null unless the text is a JSON object. Read its fields
    with :func:`field`. The parser skips all other members without building them.
    """
    text = payload_text() if text is None else text
    return with_json_object(
        rows, text, _build_read_schema(_build_field_tree(paths)), "event"
    )


def field(path: str) -> Column:
    """The typed value of a parsed field; null if absent or unreadable as its type."""
    _, convert = EVENT_FIELDS[path]
    return convert(raw_field(path))


def raw_field(path: str) -> Column:
    """A parsed field before it is converted to its type."""
    return F.col(f"event.{path}")


def typed_event() -> Column:
    """The whole parsed payload as a nested struct of typed values."""

    def nest(tree: dict) -> Column:
        members = {
            k: nest(v) if isinstance(v, dict) else _strict_field(v)
            for k, v in tree.items()
        }
        return F.struct(*(value.alias(name) for name, value in members.items()))

    return nest(_build_field_tree(EVENT_FIELDS))


def validate_records(records: DataFrame, **extra: str) -> DataFrame:
    """Add to every log record the columns of its page, and a verdict.

    ``reason`` names the first fault of the record, if any. ``rejected`` tells whether that
    fault keeps it out of the store; a page without a site is stored all the same. ``extra``
    maps further column names to the paths of declared fields.
    """
    parsed = with_event(records, {*INGESTED_FIELDS, *extra.values()})
    typed = evaluate_once(
        parsed,
        page_id=field("page_id"),
        user_id=field("performer.user_id"),
        created_at=field("rev_timestamp"),
    )
    rejection = (
        F.when(F.col("event").isNull(), "bad_json")
        .when(F.col("user_id").isNull(), "no_user")
        .when(~is_valid_timestamp(F.col("created_at")), "bad_timestamp")
        .when(F.col("page_id").isNull(), "bad_page_id")
    )
    return typed.withColumns(
        {
            "event_id": raw_field("meta.id").cast("string"),
            "domain": field("meta.domain"),
            "title": field("page_title"),
            "user_name": field("performer.user_text"),
            "is_bot": field("performer.user_is_bot"),
            "event_hour": hour_of(F.col("created_at")),
            "reason": F.coalesce(
                rejection, F.when(field("meta.domain").isNull(), "null_domain")
            ),
            "rejected": rejection.isNotNull(),
            **{name: field(path) for name, path in extra.items()},
        }
    )


def accepted_events(records: DataFrame, **extra: str) -> DataFrame:
    """The log records that the store takes, flattened; repeated events are all kept."""
    return validate_records(records, **extra).where(~F.col("rejected"))


def latest_event_per_page(events: DataFrame) -> DataFrame:
    """For each page, the event that the log delivered last."""
    return last_per_key(events, PAGE_KEY, LOG_ORDER)


def logged_pages(records: DataFrame, **extra: str) -> DataFrame:
    """The pages that ingesting these records into an empty store would leave."""
    return latest_event_per_page(accepted_events(records, **extra))


def _strict_field(path: str) -> Column:
    """As :func:`field`, but an object, a list or a boolean is no text.

    The parser spells such values out. Only a text that looks like one is parsed again, to tell
    it from a string with the same content.
    """
    if EVENT_FIELDS[path] is not TEXT:
        return field(path)
    again = F.from_json(
        payload_text(), _build_read_schema(_build_field_tree([path]), VariantType())
    )
    for name in path.split("."):
        again = again[name]
    return F.when(
        field(path).rlike(_STRINGIFIED_JSON_PATTERN), string_value(again)
    ).otherwise(field(path))


def _build_field_tree(paths: Collection[str]) -> dict:
    """The chosen declared fields as nested dictionaries whose leaves are their paths."""
    root: dict = {}
    for path in filter(paths.__contains__, EVENT_FIELDS):
        *parents, name = path.split(".")
        branch = root
        for parent in parents:
            branch = branch.setdefault(parent, {})
        branch[name] = path
    return root


def _build_read_schema(tree: dict, leaf: DataType | None = None) -> StructType:
    schema = StructType()
    for name, member in tree.items():
        if isinstance(member, dict):
            schema.add(name, _build_read_schema(member, leaf))
        else:
            schema.add(name, leaf or EVENT_FIELDS[member][0])
    return schema
