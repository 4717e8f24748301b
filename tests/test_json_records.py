"""The malformed JSON in this module is synthetic test data."""

import pytest
from pyspark.errors import PySparkException

from orderloom.jobs.payloads import (
    QUARANTINE,
    RECORDS,
    stage_payloads,
    validate_payloads,
)
from orderloom.operators.conform import Field, conform_to_schema, find_width_violations
from orderloom.sources.json_records import detect_schema_drift, parse_records
from tests.support import (
    NOW,
    collect_multiset,
    multiset_of,
    get_executed_plan,
    make_df,
    payload,
    table,
)

FIELDS = [
    Field("zip_code", width=5, source="zip"),
    Field("note"),
    Field("company_id", "bigint", source="companyId"),
]


def parse(body):
    row = parse_records(make_df("body string", (body,)), "body", FIELDS).collect()[0]
    return row.fault or [tuple(record) for record in row.records]


@pytest.mark.parametrize(
    "body, records",
    [
        (None, []),
        (" [ ] ", []),
        ('\n{"companyId": "7"}', [(None, None, 7)]),
        ('[{"CompanyId": "x", "Zip": "1"}, {}]', [(None, None, None)] * 2),
        ('[{"zip": " \\u00f1📦456", "note": "a\\n "}]', [(" ñ📦45", "a\n ", None)]),
        (
            f'[{{"zip": 1234567, "note": {"9" * 45}, "companyId": -2147483648}}]',
            [("12345", "9" * 45, -(2**31))],
        ),
        (
            '[{"zip": null, "note": ["a"], "companyId": {}}, {"note": "[1]"}]',
            [(None,) * 3, (None, "[1]", None)],
        ),
        ('{"zip": "{}", "note": {"a": 1}}', [("{}", None, None)]),
        (
            '[{"note": "[VIP] \\"a\\\\"}, {"extra": {"a": 1, "a": 2}}]',
            [(None, '[VIP] "a\\', None), (None,) * 3],
        ),
    ],
)
def test_parses_well_formed_bodies(body, records):
    assert parse(body) == records


def get_parse_errors(bodies):
    return dict(
        parse_records(make_df("body string", *zip(bodies)), "body", FIELDS)
        .select("body", "fault")
        .collect()
    )


def test_malformed_or_non_object_json_is_flagged_as_bad_json():
    bodies = [
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "<html>",
        '[{"zip": "1"',
        "[null]",
        "[1]",
        "[[]]",
        '[""]',
        "[{}, 1]",
    ]
    bodies += [
        "[{}] x",
        "[]]",
        "{}{}",
        "{},{}",
        "{}],[{}",
        "[{},]",
        "[{'zip': 1}]",
        "[{zip: 1}]",
        "[{}] // note",
    ]
    bodies += [
        '[{"a": 01}]',
        '[{"a": NaN}]',
        '[{"a": "\t"}]',
        '[{"a": "\\x"}]',
        '[{"a": [1,]}]',
        '[],[{"seal": 1}]',
    ]
    assert get_parse_errors(bodies) == dict.fromkeys(bodies, "bad_json")


def test_one_invalid_number_rejects_entire_body():
    values = [
        '"x"',
        '""',
        '"3,5"',
        '"7\\n"',
        '"[1]"',
        "true",
        "2147483648",
        '"-2147483649"',
        "1.5",
        "9" * 45,
    ]
    bodies = [f'[{{"companyId": 1}}, {{"companyId": {value}}}]' for value in values]
    assert get_parse_errors(bodies) == dict.fromkeys(bodies, "bad_number")


def test_filtering_on_rejection_reason_does_not_reparse_json(store):
    payloads_df = store.publish(
        {"payloads": table("sync_payloads", [payload(1)])}
    ).read("payloads")
    filtered_plan = get_executed_plan(
        validate_payloads(payloads_df).filter("reason IS NULL")
    )
    assert filtered_plan.count("from_json") == get_executed_plan(
        validate_payloads(payloads_df)
    ).count("from_json")


def test_schema_drift_counts_unknown_missing_nested_and_truncated_fields():
    bodies = [
        '[{"zip": "123456", "extra": null}, {"zip": 123456, "extra": [1]}, {"zip": "[1234]", "companyId": "x"}]',
        '{"zip": {"long": "value"}}',
        "[{}]",
        '[{"ignored": 1',
        None,
    ]
    assert collect_multiset(
        detect_schema_drift(make_df("body string", *zip(bodies)), "body", FIELDS)
    ) == multiset_of(
        ("zip", True, 4, 1, 0, 1, 2),
        ("note", True, 0, 5, 0, 0, 0),
        ("companyId", True, 1, 4, 0, 0, 0),
        ("extra", False, 2, 3, 1, 1, 0),
    )


def test_duplicate_key_in_unknown_field_does_not_flag_strings_as_nested():
    body = '[{"note": "[VIP] Hotel"}, {"note": "x", "extra": {"a": 1, "a": 2}}]'
    drift_df = detect_schema_drift(make_df("body string", (body,)), "body", FIELDS)
    assert collect_multiset(drift_df.filter("nested > 0"), "field_name") == multiset_of(
        ("extra",)
    )


def test_malformed_payloads_are_quarantined_with_raw_body(store):
    payloads = [
        payload(1, {"cardcode": "A"}, {"cardcode": "A"}),
        {"payload_id": 2, "sent_at": NOW, "body": "[{"},
    ]
    version = stage_payloads(table("sync_payloads", payloads), store)
    assert collect_multiset(
        version.read(RECORDS), "payload_id", "record_no", "card_code"
    ) == multiset_of((1, 0, "A"), (1, 1, "A"))
    assert collect_multiset(version.read(QUARANTINE)) == multiset_of(
        (2, NOW, "bad_json", "[{")
    )


def test_conform_to_schema_casts_fills_missing_columns_and_rejects_oversized_strings():
    assert collect_multiset(
        conform_to_schema(
            make_df("companyId string, zip string", ("7", "📦" * 5)), FIELDS
        )
    ) == multiset_of(("📦" * 5, None, 7))
    oversized_df = make_df("zip string", ("12345 ",))
    assert oversized_df.select(find_width_violations(oversized_df, FIELDS)).collect()[
        0
    ][0] == [("zip_code", 5, 6)]
    with pytest.raises(PySparkException, match="longer than 5"):
        conform_to_schema(oversized_df, FIELDS).collect()
