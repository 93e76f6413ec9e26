"""Compare JSON field extraction with Python's parser. The malformed inputs are synthetic test data."""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listinglens.functions.documents import (
    ELEMENT_PARSER,
    REQUEST_PARSER,
    as_offset,
    shop_of,
)
from listinglens.functions.json_text import JsonParser, as_flag, as_number, as_texts
from tests.builders import make_request_body, compact, element
from tests.sql_checks import fetch_rows

PERIOD = {"startAt": "2024-01-05", "finishAt": "2024-01-09"}
ELEMENTS = [
    element(7),
    element(8, "PLUS", badge={"new": True, "stars": 4}, tags=["a", None]),
    element(
        153, "PLUS", temporaryCloseDate=PERIOD, closeDate=PERIOD | {"finishAt": None}
    ),
]
BODIES = [
    make_request_body(franchiseNumber=3, keyword="국수"),
    '{"page":{"from":25,"size":25},"subRegionId4User":1101,"appVersion":"8.4"}',
]


def evaluate_expression(spark, texts, build_expr):
    table = pa.table({"text": pa.array(texts, pa.string())})
    result_df = spark.createDataFrame(table).select(
        build_expr(F.col("text")).alias("value")
    )
    return result_df.toArrow()["value"].to_pylist()


def parse(text, **options):
    """Parse a JSON object, or return None. Unlike Python's default, NaN and Infinity are invalid."""
    try:
        value = json.loads(text, parse_constant=int, **options)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def field(text, path):
    def resolve_path(value):
        for key in path.split("."):
            value = value.get(key) if isinstance(value, dict) else None
        return value

    raw_value = resolve_path(parse(text, parse_int=str, parse_float=str))
    return (
        raw_value
        if isinstance(raw_value, str | None)
        else compact(resolve_path(parse(text)))
    )


def generate_single_edit_variants(text):
    """Yield every truncation, single-character deletion and single-character insertion of the text."""
    for index in range(len(text) + 1):
        yield text[:index]
        yield text[:index] + text[index + 1 :]
        yield from (text[:index] + character + text[index:] for character in ' "0,}\t')


def assert_parsing_matches_python(spark, parser, texts):
    def validate_and_extract(text):
        return F.struct(parser.is_valid(text), parser.fields(text, *parser.paths))

    for text, result in zip(
        texts, evaluate_expression(spark, texts, validate_and_extract), strict=True
    ):
        is_valid, fields = result.values()
        assert is_valid == (parse(text) is not None), text
        expected = {name: field(text, path) for name, path in parser.paths.items()}
        assert (fields or dict.fromkeys(expected)) == expected, text


@pytest.mark.parametrize(
    ("document", "originals"), [(ELEMENT_PARSER, ELEMENTS), (REQUEST_PARSER, BODIES)]
)
def test_single_edit_variants_match_python_parser(spark, document, originals):
    texts = [
        text
        for original in originals
        for text in generate_single_edit_variants(original)
    ]
    assert_parsing_matches_python(spark, document, texts)


def test_shop_number_fast_path_matches_python_parser(spark):
    texts = [
        text
        for original in ELEMENTS
        for text in generate_single_edit_variants(original)
    ]
    assert evaluate_expression(spark, texts, shop_of) == [
        field(text, "shopNumber") for text in texts
    ]


KEYS = st.sampled_from(["subRegionId4User", "categoryId", "page", "from", "other"])
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('ab"\\{}, 식', max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(KEYS, children, max_size=3),
    max_leaves=4,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.dictionaries(KEYS, VALUES), min_size=20, max_size=40))
def test_arbitrary_objects_match_python_parser(spark, objects):
    assert_parsing_matches_python(
        spark, REQUEST_PARSER, [*map(compact, objects), *map(json.dumps, objects)]
    )


def test_only_single_complete_object_is_valid(spark):
    texts = [
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"subRegionId4User":1},null]} junk',
        '{"a":1},{"seal":"~0~"}]}',
        '{"a":1}],"items":[{},{"a":1}',
        "{1.5:2}",
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        "null",
    ]
    assert evaluate_expression(
        spark, [*texts, None, " {}\n"], REQUEST_PARSER.is_valid
    ) == [False] * 12 + [True]


def test_preserves_number_formatting(spark):
    texts = [element(7).replace("50.5", number) for number in ("58.10", "1e2", "-0.50")]
    scores = evaluate_expression(
        spark,
        texts,
        lambda text: ELEMENT_PARSER.fields(text, "shop_score")["shop_score"],
    )
    assert scores == ["58.10", "1e2", "-0.50"]


@pytest.mark.parametrize(
    ("page", "offset"),
    [
        ('{"from":0,"categoryId":1.5}', "0"),
        ('{"from":-0}', "-0"),
        ('{"from":1.50,"size":[1e2,"1e2","\\":1.50,"]}', "1.50"),
    ],
)
def test_preserves_nested_number_formatting(spark, page, offset):
    def extract_fields(text):
        return REQUEST_PARSER.fields(text, "category_cd", "page", "page_offset")

    [fields] = evaluate_expression(
        spark, [f'{{"categoryId": 2.0 , "page":{page}}}'], extract_fields
    )
    assert fields == {"category_cd": "2.0", "page": page, "page_offset": offset}


def test_fast_path_handles_extra_keys_reordered_keys_and_whitespace(spark, monkeypatch):
    null_struct = F.lit(None).cast("struct<shop_no: string, ad_kind: string>")
    monkeypatch.setattr(JsonParser, "_parse", lambda *args: null_struct)
    reordered = compact(dict(reversed(json.loads(element(7, "PLUS")).items())))
    texts = [element(7, "PLUS", rating=4.5, tags=["new"]), reordered]
    fields = evaluate_expression(
        spark, texts, lambda text: ELEMENT_PARSER.fields(text, "shop_no", "ad_kind")
    )
    assert fields == [{"shop_no": "7", "ad_kind": "PLUS"}] * 2
    assert (
        evaluate_expression(spark, [*texts, json.dumps(json.loads(texts[0]))], shop_of)
        == ["7"] * 3
    )


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (as_number, {"5.5": 5.5, "1e2": 100.0, "1e999": None, "NaN": None, "5d": None}),
        (as_flag, {"true": True, "false": False, "1": None, "True": None}),
        (
            as_offset,
            {
                "0": 0,
                "007": 7,
                "1234567890": None,
                "-1": None,
                "5\n": None,
                "next": None,
            },
        ),
        (
            as_texts,
            {
                "[]": [],
                '["A","B"]': ["A", "B"],
                '["a b",null]': ["a b", None],
                "5": None,
            },
        ),
    ],
)
def test_type_conversions(spark, convert, expected):
    assert evaluate_expression(spark, list(expected), convert) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("document", "query", "share"),
    [
        (ELEMENT_PARSER, "SELECT element FROM all_elements", 0.95),
        (REQUEST_PARSER, "SELECT request FROM request_log", 0.85),
    ],
)
def test_fast_path_patterns_match_most_log_records(sample_dir, document, query, share):
    pattern = re.compile(rf"\{{{document.usual_layout(lambda name, value: value)}\}}")
    texts = [text or "" for (text,) in fetch_rows(sample_dir, query)]
    assert sum(bool(pattern.fullmatch(text)) for text in texts) > share * len(texts)
