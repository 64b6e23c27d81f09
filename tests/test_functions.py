"""Compare column expressions with plain Python equivalents. Keys and malformed text are synthetic."""

import csv
import io
import itertools
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, size, transform

from tests import day_by_day
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import to_multiset, make_df
from watchbook import Policy
from watchbook.days import resolve_date, parse_file_date, date_range
from watchbook.functions import csv_text, dates, feed_records, hashing, keys
from watchbook.operators import feeds


def evaluate(spark, data_type, values, *expressions):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    results = df.select(
        *[e.alias(f"e{i}") for i, e in enumerate(expressions)]
    ).toArrow()
    return list(zip(*(column.to_pylist() for column in results.columns)))


@pytest.mark.parametrize("order", ["big", "little"])
def test_hash_buckets_use_all_128_bits(spark, order):
    texts = EDGE_CASE_STRINGS + [f"KEY{n}" for n in range(300)]
    moduli = [1, 7, 10000, 2**30 - 35, 2**30]
    buckets = [hashing.hash_bucket("value", "s:", modulus, order) for modulus in moduli]
    expected = [
        tuple(day_by_day.bucket("s:", text, m, order) for m in moduli) for text in texts
    ]
    assert evaluate(spark, "string", [*texts, None], *buckets) == [
        *expected,
        (None,) * 5,
    ]


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        ("big", [(34, 6594, True, 23), (33, 9769, False, 22)]),
        ("little", [(37, 6994, True, 24), (34, 3004, True, 19)]),
    ],
)
def test_schedule_matches_expected_values_for_known_keys(spark, order, expected):
    schedule_funcs = (
        hashing.promotion_delay,
        hashing.delisting_bucket,
        hashing.will_delist,
        hashing.delisting_delay,
    )
    columns = [func("value", Policy(byte_order=order)) for func in schedule_funcs]
    assert (
        evaluate(spark, "string", ["AAAAAAAA00001", "AAAAAAAA00004"], *columns)
        == expected
    )


@pytest.mark.parametrize(
    "wrong",
    [{"byte_order": "middle"}, {"promotion_delay": (0, 3)}, {"delisting_rate": 70}],
)
def test_policy_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Policy(**wrong)


def test_parsing_matches_python_csv_for_all_short_inputs(spark):
    texts = [
        "".join(t) for n in range(1, 7) for t in itertools.product('é,"\r\n', repeat=n)
    ]
    records = csv_text.split_records(col("value"))
    parsed = evaluate(
        spark,
        "string",
        texts,
        transform(records, csv_text.field_values),
        transform(records, csv_text.field_count),
        csv_text.field_values(csv_text.first_record(col("value"))),
        transform(records, csv_text.canonical_record),
    )
    canonical_pairs = set()
    for text, (fields, counts, header, canonical) in zip(texts, parsed, strict=True):
        expected = list(csv.reader(io.StringIO(text, newline="")))
        assert (fields, counts, header) == (
            expected,
            list(map(len, expected)),
            expected[0],
        ), text
        canonical_pairs.update(zip(canonical, map(tuple, expected)))
    assert (
        len(canonical_pairs)
        == len(dict(canonical_pairs))
        == len({fields for _, fields in canonical_pairs})
    )


def test_long_fields_and_wide_records_are_not_truncated(spark):
    text = '"' + 'a"",\n' * 200_000 + '",' + '"b",' * 50_000
    fields = csv_text.field_values(csv_text.split_records(col("value"))[0])
    sizes = evaluate(spark, "string", [text], length(fields[0]), size(fields))
    assert sizes == [(800_000, 50_002)]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text()] * 3, st.none() | st.dates()), min_size=30
    )
)
def test_row_encoding_matches_python_csv(spark, values):
    edge_cases = [(text, text, text, None) for text in EDGE_CASE_STRINGS]
    rows = [(*row, None, date(2025, 1, 1)) for row in values + edge_cases]
    stacked_df = feeds.stack_feeds({"inscription": make_df(spark, "inscription", rows)})
    expected = io.StringIO(newline="")
    csv.writer(expected).writerows(row[:5] for row in rows)
    lines = [
        row.line + "\r\n"
        for row in feeds.encode_rows(stacked_df).select("line").collect()
    ]
    assert "".join(lines) == expected.getvalue()


def test_date_parsing_accepts_only_valid_zero_padded_dates(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31"]
    invalid = [
        "2025-02-29",
        "2025-1-05",
        "0000-01-01",
        "20250105",
        "2025-01-0５",
        " 2025-01-5",
        "",
    ]
    texts = [*valid, *invalid, "2025-01-05\n"]
    parsed = evaluate(spark, "string", texts, dates.parse_iso_date(col("value")))
    assert parsed == [(date.fromisoformat(text),) for text in valid] + [(None,)] * 8
    assert [parse_file_date(f"{text}.csv") for text in valid + invalid] == [
        d for (d,) in parsed[:-1]
    ]


def test_fast_validation_accepts_only_valid_dates(spark):
    texts = [f"2025-{month:02d}-{day:02d}" for month in range(14) for day in range(33)]
    files = [("radiation", text, f"header\r\nA,{text},,B\r\n") for text in texts]
    valid_df = make_df(spark, "feed string, day string, text string", files).filter(
        feed_records.passes_fast_validation(col("text"))
    )
    expected_dates = date_range(date(2025, 1, 1), date(2025, 12, 31))
    assert [row.day for row in valid_df.collect()] == list(map(str, expected_dates))


def test_date_argument_defaults_and_validation():
    assert resolve_date(None) == date.today()
    for invalid_date in ("2025-1-5", "20250105", "2025-13-01"):
        with pytest.raises(ValueError):
            resolve_date(invalid_date)
    with pytest.raises(ValueError):
        date_range(date(2025, 1, 2), date(2025, 1, 1))


def test_packed_dates_preserve_sort_order_and_round_trip(spark):
    days = [date.min, date(1969, 12, 31), date(1970, 1, 1), date(2025, 1, 1), date.max]
    pairs = list(itertools.product(days, [None, *days]))
    unpacked_df = (
        make_df(spark, "a date, b date", pairs[::-1])
        .select(dates.pack_dates("a", "b").alias("pair"))
        .orderBy("pair")
        .select(dates.first_date("pair"), dates.unpack_second_date("pair"))
    )
    assert list(to_multiset(unpacked_df)) == pairs


def test_strict_decoding_fails_on_a_malformed_date(spark):
    schema = "cle_bdf string, date_radiation string"
    decoded_df = feeds.decode_rows(
        make_df(spark, schema, [("", ""), ("A", "2025-01-05")])
    )
    assert set(to_multiset(decoded_df)) == {(None, None), ("A", date(2025, 1, 5))}
    with pytest.raises(
        Exception, match="date_radiation is not a yyyy-MM-dd date: 2025-1-5"
    ):
        feeds.decode_rows(make_df(spark, schema, [("A", "2025-1-5")])).collect()


def test_pseudonyms_are_well_formed_and_use_the_whole_alphabet(spark):
    texts = [str(n) for n in range(2000)]
    pseudonyms = [
        key for (key,) in evaluate(spark, "string", texts, keys.pseudonym(col("value")))
    ]
    assert all(re.fullmatch("[A-Z]{8}[0-9]{5}", key) for key in pseudonyms)
    assert [len(set(characters)) for characters in zip(*pseudonyms)] == [26] * 8 + [
        10
    ] * 5
