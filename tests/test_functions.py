"""Tests for column functions. The malformed JSON and the URLs are synthetic."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from reelmill.functions import json_text, text, times
from tests.support import parse_ts


def assert_column_function(table, function, cases, data_type="string"):
    """Assert that a column function returns the expected value for each (input, expected) pair."""
    input_df = table(
        f"number int, value {data_type}", *enumerate(value for value, _ in cases)
    )
    results = dict(input_df.select("number", function(F.col("value"))).collect())
    assert [(value, results[index]) for index, (value, _) in enumerate(cases)] == cases


def test_bare_handle_strips_only_leading_at_signs(table):
    assert_column_function(
        table,
        text.bare_handle,
        [("@@a@", "a@"), ("a@b", "a@b"), ("@", ""), (" @a", " @a"), (None, None)],
    )


def test_tag_set_lowercases_and_trims_spaces_but_preserves_tabs(table):
    cases = [
        ([" A", "a ", "a\t", "", " ", None, "ЖУК"], ["a", "a\t", "жук"]),
        ([], []),
        (None, None),
    ]
    assert_column_function(table, text.tag_set, cases, "array<string>")


def test_handle_url_takes_precedence_over_earlier_user_url(table):
    cases = [
        ("videos.example/user/old and videos.example/@new.x/videos", "new.x"),
        ("videos.example/@/ videos.example/@Çé-ヌ_1?view=0", "Çé-ヌ_1"),
        ("videos.example/@/ videos.example/user/old", "old"),
        ("See videos.example/@ana.", "ana."),
        ("videosXexample/@ana VIDEOS.EXAMPLE/@ana videos.example/c/ana", None),
        ("filler " * 50_000 + "videos.example/@late", "late"),
        (None, None),
    ]
    assert_column_function(table, text.channel_user_id, cases)
    assert_column_function(
        table,
        lambda html: text.channel_user_id(html, "my-clips.test"),
        [("my-clips.test/@ana", "ana")],
    )


def test_redirect_target_requires_leading_marker_and_uses_first_link(table):
    cases = [
        ('<div class="redirect"><a href="/wiki/A_(b)"><a href="/wiki/C">', "A_(b)"),
        ('<div class="redirect">no link', None),
        (' <div class="redirect"><a href="/wiki/A">', None),
    ]
    assert_column_function(table, text.redirect_target, cases)


def test_from_epoch_seconds_converts_to_utc_and_truncates_fraction(table):
    cases = [
        ("1772937000", parse_ts("2026-03-08 02:30")),
        ("1.7729370009E9", parse_ts("2026-03-08 02:30")),
        ("-1", parse_ts("1969-12-31 23:59:59")),
        *(
            (value, None)
            for value in [
                "2 weeks ago",
                "",
                "NaN",
                "1e30",
                "99999999999999999999",
                None,
            ]
        ),
    ]
    assert_column_function(table, times.from_epoch_seconds, cases)


def test_from_iso_time_converts_to_utc(table):
    cases = [
        ("2026-03-08T02:30:00Z", parse_ts("2026-03-08 02:30")),
        ("2026-03-08T02:30:00", parse_ts("2026-03-08 02:30")),
        ("2026-03-01T01:00:00.25+02:00", parse_ts("2026-02-28 23:00:00.25")),
        *(
            (value, None)
            for value in ["2026-02-30T00:00:00Z", "2027", "unknown", "now", "", None]
        ),
    ]
    assert_column_function(table, times.from_iso_time, cases)


def test_month_numbers_and_labels_match_python_implementation(table):
    days = [date(999, 1, 1), date(2025, 12, 31), date(2026, 1, 1)]
    cases = list(zip(days, ["0999/01", "2025/12", "2026/01"], strict=True))
    assert_column_function(
        table, lambda day: times.month_label(times.month_number(day)), cases, "date"
    )
    assert [
        (day, times.month_label_of(times.month_number_of(day))) for day in days
    ] == cases


def test_lookback_start_date_matches_months_between_cutoff(table):
    days = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)]
    bounds_df = table(
        "latest date, bound date",
        *((day, times.lookback_start_date(day, 6)) for day in days),
    )
    boundary_days_df = bounds_df.withColumn(
        "day", F.explode(F.expr("sequence(bound - 40, bound + 40)"))
    )
    assert boundary_days_df.where(
        "(months_between(latest, day) <= 6) != (day >= bound)"
    ).isEmpty()


def test_is_json_validates_entire_string(table):
    valid = [
        '{"a": 1}',
        ' {"a": 1, "a": 2}\r',
        "[]",
        "null",
        "7",
        '"text"',
        '{"unused": [{}]}',
    ]
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        "",
        None,
    ]
    invalid += [
        '{"a": "tab\there"}',
        '{"a": "\\q"}',
        '{"a": 1,}',
        "['a']",
        "{\"skipped\": {'a': 1}}",
    ]
    # Synthetic injection attempts that try to close an enclosing JSON array or object.
    invalid += [
        '{"yt_user":"a","views":5}],"x":[1',
        '{"yt_user":"a","views":5}],"whole":true} junk',
        '{},{}],"x":[1',
    ]
    invalid += ['{},"x":1', '7,"x":1', '7],"x":[1', "{},null]}", "7}", "7]"]
    assert_column_function(
        table, json_text.is_json, [(value, value in valid) for value in valid + invalid]
    )


def test_type_mismatch_does_not_affect_other_fields(table):
    cases = [
        ('{"list": {"name": "inner"}, "name": "\\u00e9"}', (None, "é")),
        ('{"list": ["x", null], "name": null}', (["x", None], None)),
        ("{}", (None, None)),
        ('[{"name": "a"}]', None),
        ('{"name": "raw tab\t", "list": []}', None),
    ]
    assert_column_function(
        table,
        lambda value: json_text.parse_json_object(
            value, "struct<list:array<string>, name:string>"
        ),
        cases,
    )


def test_parses_very_long_string_without_truncation(spark):
    document = F.concat(
        F.lit('{"text": "'),
        F.repeat(F.col("id").cast("string"), 21_000_000),
        F.lit('"}'),
    )
    parsed = json_text.parse_json_object(document, "struct<text:string>")
    assert spark.range(1).select(F.length(parsed["text"])).first() == (21_000_000,)


def test_json_field_types_are_inferred_from_literal_syntax(table):
    literals_by_type = {
        "integer": ["7", "-0", "9" * 45],
        "decimal": ["7.0", "1e3", "1e999"],
        "string": [
            '"7"',
            '"[1]"',
            '"true"',
            '""',
            '"a \\" b \\\\"',
            '"' + "\\n" * 20_000 + '"',
        ],
        "boolean": ["false"],
        "null": ["null"],
        "array": ['["s"]'],
        "object": ['{"inner": 1}'],
    }
    cases = [
        (f'{{"\\u00e9": {value}}}', [("é", json_type)])
        for json_type, values in literals_by_type.items()
        for value in values
    ]
    assert_column_function(
        table, json_text.json_field_types, [*cases, ('{"a": "cut', None), ("[1]", None)]
    )
