"""Tests for strict JSON parsing against Python's parser. The malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.functions.json_text import is_json, whole_number, with_json_object
from pagetide.sources.inputs import literal_rows
from tests import brute_force

SCHEMA = "flag boolean, inner struct<flag:boolean, name:string>, name string"

JSON_EDGE_CASES = [
    *(
        "",
        " ",
        "null",
        "true",
        "5",
        "-0.5e3",
        '"text"',
        "[]",
        "[{}]",
        "{}",
        ' \t{"name":"a"}\r\n',
    ),
    *(
        "NaN",
        "Infinity",
        "01",
        "+1",
        "1.",
        "nul",
        "{'name':'a'}",
        "{name:1}",
        '{"name":"a",}',
    ),
    *(
        "{} {}",
        "{},{}",
        "{}]",
        "{}}",
        "{} x",
        "1 2",
        '{}],"items":[{}',
        "{}//",
        "\ufeff{}",
    ),
    *(
        '{"name":"a\tb"}',
        '{"name":"\\x41"}',
        '{"name":"\\ud83d\\ude00"}',
        '{},{"_seal":1}',
    ),
    '{"flag":"yes","inner":{"flag":1,"name":"b"},"name":"a"}',
    '{"flag":{"name":"x"},"inner":[{"name":"y"}],"name":"a"}',
    '{"inner":"text","_error":"x","_seal":"x","name":"a"}',
    '{"inner":{"flag":[true],"name":"b"},"other":{"name":"x"},"flag":true}',
]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(5)
    fuzzed_texts = []
    for original in JSON_EDGE_CASES[-4:]:
        fuzzed_texts += [original[:end] for end in range(len(original))]
        for _ in range(400):
            position = rng.randrange(len(original))
            char = rng.choice(["", *'{}[]",:\\ 1e'])
            fuzzed_texts.append(
                original[:position] + char + original[position + rng.randrange(2) :]
            )
    return literal_rows(
        spark, "text string", [(text,) for text in {*JSON_EDGE_CASES, *fuzzed_texts}]
    )


def test_is_json_accepts_only_a_single_complete_value(texts):
    validity_by_text = dict(texts.select("text", is_json(F.col("text"))).collect())
    assert validity_by_text == {
        text: brute_force.is_json(text) for text in validity_by_text
    }


def test_parses_objects_and_nulls_only_fields_with_type_mismatch(texts):
    schema = StructType.fromDDL(SCHEMA)
    for text, parsed in with_json_object(
        texts, F.col("text"), schema, "parsed"
    ).collect():
        expected = json.loads(text) if brute_force.is_json(text) else None
        assert (parsed is not None) == isinstance(expected, dict), text
        if parsed is None:
            continue
        flag, name, inner = map(expected.get, ("flag", "name", "inner"))
        assert parsed.flag == (flag if isinstance(flag, bool) else None), text
        if isinstance(name, str | None):
            assert parsed.name == name, text
        if isinstance(inner, dict) and isinstance(inner.get("name"), str):
            assert parsed.inner.name == inner["name"], text


def test_whole_number_accepts_only_plain_64_bit_integers(spark):
    valid_cases = {"0": 0, "007": 7, "-3": -3, str(2**63 - 1): 2**63 - 1}
    invalid_cases = dict.fromkeys(
        [str(2**63), "1.0", "1e3", " 1", "1\n", "+1", "x9", "٣", "", None]
    )
    texts_df = literal_rows(
        spark, "text string", [(text,) for text in valid_cases | invalid_cases]
    )
    assert (
        dict(texts_df.select("text", whole_number(F.col("text"))).collect())
        == valid_cases | invalid_cases
    )
