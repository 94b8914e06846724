"""Test column expressions on edge cases. The malformed JSON and CSV inputs are synthetic."""

import csv
import io
import json
from datetime import date, datetime
from itertools import product

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, map_keys, transform

from tests.support import rows
from tests.support.frames import evaluate
from tracklake.functions import arrays, csv_text, dates, json_text, paths, tracks
from tracklake.schemas import DATE, INT, SONG


def check(spark, function, expected, input_type="string"):
    assert (
        dict(
            zip(expected, evaluate(spark, function, expected, input_type), strict=True)
        )
        == expected
    )


def parse_csv(body):
    return transform(csv_text.split_records(body), csv_text.split_fields)


def test_parse_release_date(spark):
    invalid = [
        "0000",
        "1677-09-21",
        "2262-04-12",
        "abcd",
        "2024-02-30",
        "2024-11-01 junk",
        "1999-7",
    ]
    expected = {
        "1999": date(1999, 1, 1),
        "1999-07": date(1999, 7, 1),
        "1999-07-04": date(1999, 7, 4),
        "1677-09-22": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
    }
    expected_nulls = dict.fromkeys(
        [*invalid, "July 4, 1999", " 1999", "1999\n", "", None]
    )
    check(spark, dates.parse_release_date, expected | expected_nulls)


def test_parse_added_at_converts_to_utc(spark):
    expected = {
        "2024-11-01T23:00:00Z": datetime(2024, 11, 1, 23),
        "2024-11-01T23:00Z": datetime(2024, 11, 1, 23),
        "2024-11-01T23:00:00.25-02:00": datetime(2024, 11, 2, 1, 0, 0, 250_000),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "1970-01-01T00:00:00Z": datetime(1970, 1, 1),
    }
    invalid = [
        "2024-11-01",
        "2024-11-01T23:00:00",
        "2024-13-01T00:00:00Z",
        "now",
        "",
        None,
    ]
    check(spark, dates.parse_added_at, expected | dict.fromkeys(invalid))


def test_date_parts(spark):
    sunday = date(2025, 1, 5)
    monday = date(2025, 1, 6)
    check(spark, dates.weekday_number, {sunday: 0, monday: 1, None: None}, "date")
    check(spark, dates.weekday_name, {0: "Sunday", 6: "Saturday", None: None}, "int")
    check(spark, dates.week_start, {sunday: date(2024, 12, 30), monday: monday}, "date")
    check(spark, dates.month_start, {monday: date(2025, 1, 1), None: None}, "date")


def test_duration_buckets_round_down(spark):
    check(
        spark,
        tracks.duration_bucket,
        {179_999: 2, 180_000: 3, -1: -1, None: None},
        "int",
    )


def test_recency_uses_current_date_by_default(spark):
    expected = {date.today(): "New", date(2000, 1, 1): "Old", None: "Old"}
    check(spark, tracks.label_recency, expected, "date")


def test_last_path_segment(spark):
    check(
        spark, paths.last_path_segment, {"a/b?si=1": "b?si=1", "a/": "", "bare": "bare"}
    )


def test_batch_path_round_trips_run_metadata(spark):
    run_time = datetime(2025, 3, 9, 2, 30, 5)
    path = "transformed_data/songs_data/songs_transformed_20250309T023005_17"
    check(
        spark,
        lambda ts: paths.batch_path(SONG, ts, lit(17)),
        {run_time: path},
        "timestamp_ntz",
    )
    check(spark, paths.run_time_of, {path: run_time, "other.csv": None})
    check(spark, paths.run_id_of, {f"{path}_2.csv": 17, "other.csv": None})
    check(spark, paths.table_of, {path: "song", path.upper(): None})


def test_first_per_key_keeps_first_occurrence(spark):
    words = [["bee", "ant", None, "bat", "ape", None], [], None]
    result = evaluate(
        spark,
        lambda value: arrays.first_per_key(value, lambda w: w[1:1]),
        words,
        "array<string>",
    )
    assert result == [[None, "ant", "bee"], [], None]


def test_csv_quoting_trimming_and_nulls(spark):
    expected = {
        '"x ""q"", y",z': [['x "q", y', "z"]],
        'NULL,"NULL",,"", NULL ,null': [[None, None, None, "", None, "null"]],
        '  a  , " b " ,\tc': [["a", " b ", "\tc"]],
        'a\\,"b\\"': [["a\\", "b\\"]],
        '\n"two\n\nlines",x\n\nlast': [["two\n\nlines", "x"], ["last"]],
        "a,b\r\nc,d\r\n": [["a", "b"], ["c", "d"]],
        '12" single,x\nnext,"cut': [['12" single', "x"], ["next", '"cut']],
        " \n,": [[None], [None, None]],
        "": [],
    }
    check(spark, parse_csv, expected)


def test_csv_with_very_long_fields_and_records(spark):
    field = 'a,"\n' * 200_000
    body = '"' + field.replace('"', '""') + '"' + ",x" * 100_000
    assert evaluate(spark, parse_csv, [body]) == [[[field] + ["x"] * 100_000]]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.lists(st.text(' ,"\n\r\\aé🎺\u2028', max_size=6), min_size=1), max_size=20
    )
)
def test_csv_round_trips_quoted_stdlib_writer_output(spark, records):
    body = io.StringIO()
    csv.writer(body, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(records)
    assert evaluate(spark, parse_csv, [body.getvalue()]) == [records]


def test_csv_cast_returns_null_for_invalid_values(spark):
    invalid_ints = dict.fromkeys(["2147483648", "1.0", "1e3", " 1", "", "3:20"])
    valid_ints = {"+7": 7, "-2147483648": -(2**31), "007": 7}
    check(spark, lambda text: csv_text.cast_field(text, INT), valid_ints | invalid_ints)
    invalid_dates = dict.fromkeys(
        ["2023-02-30", "2024", "2024-1-1", "0000-01-01", "2024-11-01 junk"]
    )
    valid_dates = dict.fromkeys(
        ["2024-11-01", "2024-11-01 23:00:00-05:00"], date(2024, 11, 1)
    )
    check(
        spark, lambda text: csv_text.cast_field(text, DATE), valid_dates | invalid_dates
    )


def playlist_names(body):
    return map_keys(json_text.decode_document(body))


def test_decode_document_preserves_key_order(spark):
    names = [f"list {number * 7 % 50}" for number in range(50)]
    check(spark, playlist_names, {json.dumps(dict.fromkeys(names)): names, " {} ": []})


def test_decode_document_rejects_malformed_or_non_object_json(spark):
    valid_json = json.dumps({"A": {"items": [rows.item("s1"), None]}, "B": None})
    truncated = [valid_json[:length] for length in range(len(valid_json))]
    invalid = [
        "[]",
        "[{}]",
        "null",
        "5",
        "{} x",
        "{}{}",
        "{}}",
        "{'A': null}",
        '{"A": {"n": NaN}}',
    ]
    malformed_nested = '{"A": {"items": [{"track": {"id": tru}}]}}'
    check(
        spark, playlist_names, dict.fromkeys([*truncated, *invalid, malformed_nested])
    )


def parse_keys_strictly(body):
    try:
        document = json.loads(body, object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return None
    return [name for name, _ in document] if isinstance(document, tuple) else None


DOCUMENT = (
    '{"A":{"items":[{"track":{"id":"s1","popularity":5,"x":[1.5,true]}}]},"B":null}'
)
INSERTIONS = [
    *'{}[],:"\\ 0-e\n',
    "",
    ',"x":1',
    ',"end":"reached"}',
    '},"document":{',
    "NaN",
]
EDITS = st.tuples(
    st.integers(0, len(DOCUMENT)), st.integers(0, 3), st.sampled_from(INSERTIONS)
)


@settings(max_examples=3, phases=[Phase.generate])
@given(st.lists(EDITS, min_size=200, max_size=200))
def test_decode_document_matches_strict_parser_on_fuzzed_json(spark, edits):
    bodies = [
        DOCUMENT[:pos] + text + DOCUMENT[pos + length :] for pos, length, text in edits
    ]
    bodies += [
        DOCUMENT[:pos] + text + DOCUMENT[pos:]
        for pos in range(80)
        for text in INSERTIONS
    ]
    check(spark, playlist_names, {body: parse_keys_strictly(body) for body in bodies})


def test_non_object_payload_does_not_affect_other_playlists(spark):
    body = json.dumps(
        {"Down": "Service unavailable", "Up": {"items": [rows.item("s1")]}}
    )
    [document] = evaluate(spark, json_text.decode_document, [body])
    assert document["Up"].items[0].track.id == "s1"
    assert document["Down"] is None or document["Down"].items is None


def test_quoted_record_fast_path_matches_per_field_parsing(spark, monkeypatch):
    tokens = ['"', ",", '","', " ", "NULL", "é", "\n"]
    texts = [
        "".join(parts) for size in range(5) for parts in product(tokens, repeat=size)
    ]
    records = [None, *texts, *[f'"{text}"' for text in texts]]
    fields = evaluate(spark, csv_text.split_fields, records)
    monkeypatch.setattr(csv_text, "_SIMPLY_QUOTED", "(?!)")
    assert fields == evaluate(spark, csv_text.split_fields, records)
