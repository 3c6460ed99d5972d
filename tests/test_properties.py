"""Compare the JSON path catalog with Python's JSON parser and the event parameter catalog with reference SQL."""

import json
import random
from collections import Counter

from tallybook.operators.json_paths import json_catalog
from tallybook.plans.catalog import read_sql_definition
from tallybook.plans.eventlog.reports import event_property_catalog
from tests.support import assert_matches_sql, assert_rows_equal, rows, run_sql

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
# Intentionally malformed test inputs.
MALFORMED_JSON = [
    *[
        "",
        " ",
        "{",
        "[1,]",
        "{'a': 1}",
        "{a: 1}",
        "NaN",
        "-Infinity",
        "01",
        "1.",
        "+1",
        "True",
        '"\t"',
        '"\\x"',
    ],
    *[
        "1 2",
        "1,2",
        "{} x",
        "1] x",
        "1} x",
        '1, "w": 2',
        "[] []",
        "1 // note",
        '[{"a": 1, "\\u0061": 2}]',
        "\ufeff1",
    ],
]
EDGE_CASE_JSON = [
    *[
        None,
        "null",
        " [ ] ",
        '"null"',
        "1e999",
        "-0",
        "1" * 60,
        '{"value": null}',
        '{"": {"": 1}}',
        '{"A": 1, "a": 2}',
    ],
    *[
        '{"a.b": 1, "a": {"b": 2}, "c[]": true, "c": [false]}',
        '{"\\u00e9\\n": [[], [[]], {}]}',
        "[" * 9 + "]" * 9,
    ],
]


def walk_json(path, value):
    yield path, JSON_TYPE_NAMES.get(type(value), "null")
    fields = (
        [(f".{key}", item) for key, item in value.items()]
        if isinstance(value, dict)
        else []
    )
    for segment, child in (
        [("[]", item) for item in value] if isinstance(value, list) else fields
    ):
        yield from walk_json(path + segment, child)


def reference_catalog(records):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return dict(pairs)

    occurrences, record_counts = Counter(), Counter()
    for name, text in records:
        try:
            path_types = list(
                walk_json(
                    "$",
                    json.loads(
                        text or "",
                        object_pairs_hook=reject_duplicate_keys,
                        parse_constant=int,
                    ),
                )
            )
        except ValueError:
            path_types = [("$", "missing" if text is None else "malformed")]
        occurrences.update((name, *path_type) for path_type in path_types)
        record_counts.update({(name, *path_type) for path_type in path_types})
    return [(*key, count, record_counts[key]) for key, count in occurrences.items()]


def test_json_catalog_handles_random_edge_case_and_malformed_input(spark):
    rng = random.Random(0)

    def generate_value(depth):
        children = [
            generate_value(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]
        return rng.choice(
            [
                None,
                1.5,
                "x",
                True,
                children,
                children,
                *[dict(zip("ab.", children))] * 3,
            ]
        )

    texts = [json.dumps(generate_value(5)) for _ in range(200)] + [
        json.dumps(list(range(50_000)))
    ]
    records = [(rng.choice(["click", None]), text) for text in texts + texts[:20]]
    records += [(text, text) for text in MALFORMED_JSON + EDGE_CASE_JSON]
    df = spark.createDataFrame(records, "name string, text string")
    assert_rows_equal(json_catalog(df, "text", ["name"]), reference_catalog(records))


def test_event_property_catalog_matches_reference_for_both_tables(
    spark, large_or_odd_dir
):
    catalog = event_property_catalog(spark, large_or_odd_dir)
    source_col = catalog.source_table
    payloads, parameters = (
        catalog.filter(source_col == name).drop(source_col)
        for name in ("events", "web_events")
    )
    assert_rows_equal(
        payloads,
        reference_catalog(
            rows(run_sql(large_or_odd_dir, "SELECT event_type, props FROM events"))
        ),
    )
    assert_matches_sql(
        parameters, large_or_odd_dir, read_sql_definition("parameter_properties")
    )
