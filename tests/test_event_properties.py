"""The profile of JSON properties, on texts made up for the test."""

from starmart.plans import event_properties as props

TEXTS = [
    '{"a": 1, "b": [1, "1", {"c": null}], "d": {"e": true}}',
    ' { "d":{"e":false}, "b":[], "a":1.0e0 } ',
    '{"a": 100000000000000000000000000000000000000001, "b": null}',
    '{"a": 100000000000000000000000000000000000000002, "x.y": "\\ud800"}',
    '{"a": 10, "d": null}', '{"a": 1e1}', '{"a": -0.0}', '{"a": 0}', '[{"a": "' + "long " * 50 + '"}]', '7',
]
UNREADABLE = {100: (None, "missing"), 101: ("", "invalid"), 102: ('{"a": 1} x', "invalid"), 103: ('{"a": {"b": 1, "b": 1}}', "repeated_name"),
              104: ('{"a": NaN}', "invalid"), 105: ("{'a': 1}", "invalid"), 106: ('{"a": 01}', "invalid"), 107: ("[" * 200_000 + "]" * 200_000, "too_deep")}


def test_paths_types_gaps_and_values(spark, tmp_path):
    rows = [(n, text) for n, text in enumerate(TEXTS)] + [(n, text) for n, (text, _) in UNREADABLE.items()] + [(103, UNREADABLE[103][0])]
    folder = str(tmp_path / "found")
    props.store_found_values(spark.createDataFrame(rows, "event_id long, props string").repartition(3), folder)
    found = spark.read.schema(props.FOUND).parquet(folder)
    profile = {r.path: (r.event_rows, r.types, round(r.null_share, 9), r.distinct_values) for r in props.event_property_profile(found).collect()}
    assert profile == {
        "$.a": (8, ["number"], 0.2, 5), "$.b": (3, ["array", "null"], 0.8, 0), "$.b[*]": (1, ["number", "object", "string"], 0.9, 2),
        "$.b[*].c": (1, ["null"], 1.0, 0), "$.d": (3, ["null", "object"], 0.8, 0), "$.d.e": (2, ["boolean"], 0.8, 2),
        "$.x.y": (1, ["string"], 0.9, 1), "$[*]": (1, ["object"], 0.9, 0), "$[*].a": (1, ["string"], 0.9, 1)}
    aside = {r.event_id: (r.reason, r.rows) for r in props.unreadable_events(found).collect()}
    assert aside == {n: (reason, 2 if n == 103 else 1) for n, (_, reason) in UNREADABLE.items()}


def test_no_events(spark, tmp_path):
    props.store_found_values(spark.createDataFrame([], "event_id long, props string"), str(tmp_path / "found"))
    found = spark.read.schema(props.FOUND).parquet(str(tmp_path / "found"))
    assert props.event_property_profile(found).count() == props.unreadable_events(found).count() == 0
