import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart import functions as fn
from tests.support import make_df, jan


def evaluate(expr, schema, *rows):
    return [row[0] for row in make_df(schema, *rows).select(expr).collect()]


def test_safe_add_and_subtract_treat_null_as_zero():
    table_spec = (
        "a int, b int, c int",
        (1, None, 3),
        (None, None, 2),
        (None, None, None),
    )
    assert evaluate(fn.safe_add(["a", "b", F.col("c")]), *table_spec) == [4, 2, 0]
    assert evaluate(fn.safe_subtract(["a", "b", "c"]), *table_spec) == [-2, -2, 0]


@pytest.mark.parametrize("function", [fn.safe_add, fn.safe_subtract, fn.surrogate_key])
@pytest.mark.parametrize("fields", ["a", []])
def test_fields_must_be_non_empty_list(function, fields):
    with pytest.raises(ValueError):
        function(fields)


def test_division_by_zero_is_null():
    rows = (6.0, 0.0), (6.0, -0.0), (0.0, 5.0), (None, 5.0), (6.0, 4.0)
    quotients = evaluate(fn.safe_divide("a", "b"), "a double, b double", *rows)
    assert quotients == [None, None, 0.0, None, 1.5]


def test_buckets_include_lower_bound_and_exclude_upper_bound():
    edges = [float(edge) for edge in range(10, 211, 10)]
    just_below_edges = [math.nextafter(edge, 0) for edge in edges]
    bucket = fn.width_bucket("v", 10, 210, 20)
    assert evaluate(bucket, "v double", *edges) == list(range(1, 22))
    assert evaluate(bucket, "v double", *just_below_edges) == list(range(21))
    assert evaluate(bucket, "v double", -1e300, 1e300, None) == [0, 21, None]


def test_bucket_bounds_may_be_columns():
    bucket = fn.width_bucket("v", "low", "high", "n")
    assert evaluate(bucket, "v int, low int, high int, n int", (25, 5, 45, 4)) == [3]


def test_whole_number_is_null_for_non_integer_or_out_of_range_values():
    values = 7002.0, -(2.0**63), 7002.5, 2.0**63, math.inf, math.nan, None
    assert (
        evaluate(fn.whole_number("v"), "v double", *values)
        == [7002, -(2**63)] + [None] * 5
    )


def test_to_cents_rounds_decimal_representation_half_away_from_zero():
    cents = evaluate(fn.to_cents("v"), "v double", 1.005, -2.675, 0.004)
    assert cents == [Decimal("1.01"), Decimal("-2.68"), Decimal("0.00")]


@pytest.mark.parametrize(
    "unit",
    "year quarter month week day hour minute second millisecond microsecond".split(),
)
def test_intervals_between_counts_boundary_crossed_by_one_microsecond(unit):
    before = datetime(2023, 12, 31, 23, 59, 59, 999999)
    after = datetime(2024, 1, 1)
    rows = (before, after), (after, before), (after, after), (None, after)
    count = fn.intervals_between("a", "b", unit)
    assert evaluate(count, "a timestamp_ntz, b timestamp_ntz", *rows) == [
        1,
        -1,
        0,
        None,
    ]


@pytest.mark.parametrize(
    ("start", "end", "unit", "expected"),
    [
        (jan(1), jan(31), "month", 0),
        (jan(1), jan(7), "week", 0),
        (date(1969, 12, 28), date(1970, 1, 5), "WEEK", 2),
        (jan(1), jan(2), "minute", 1440),
        (datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 2, 30), "hour", 1),
    ],
)
def test_intervals_between_counts_wall_clock_boundaries(start, end, unit, expected):
    assert evaluate(fn.intervals_between(start, end, unit), "v int", 0) == [expected]


def test_rejects_unknown_units_and_weekday_numbering():
    with pytest.raises(ValueError, match="fortnight"):
        fn.intervals_between("a", "b", "fortnight")
    with pytest.raises(ValueError, match="friday5"):
        fn.calendar_attributes("a", weekday="friday5")
    with pytest.raises(ValueError, match="furlong"):
        fn.haversine_distance(0, 0, 1, 1, unit="furlong")


def test_adding_months_clamps_to_month_end():
    shifted_dates = evaluate(fn.add_periods(jan(31), "month", "n"), "n int", 1, 2)
    assert shifted_dates == [datetime(2024, 2, 29), datetime(2024, 3, 31)]


@pytest.mark.parametrize(("numbering", "sunday"), [("sunday1", 1), ("monday0", 6)])
def test_calendar_attributes(numbering, sunday):
    date_df = make_df("d date", jan(7)).withColumn("key", fn.date_key("d"))
    row = date_df.withColumns(fn.calendar_attributes("d", numbering)).first()
    assert row == (jan(7), 20240107, "Sunday", sunday, 7, "January", 1, 1, 2024, True)


def test_surrogate_key_distinguishes_null_from_empty_unless_null_marker_is_empty():
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    table_spec = "a bigint, b string", (-1, "é"), (None, ""), (None, None)
    null_marker = "_surrogate_key_null_"
    expected = [
        md5("-1-é"),
        md5(f"{null_marker}-"),
        md5(f"{null_marker}-{null_marker}"),
    ]
    assert evaluate(fn.surrogate_key(["a", "b"]), *table_spec) == expected
    legacy_keys = evaluate(fn.surrogate_key(["a", "b"], null_marker=""), *table_spec)
    assert legacy_keys == [md5("-1-é"), md5("-"), md5("-")]


def test_slugify():
    names = "1950 Tram - No. 7", "Élan\tİ \N{KELVIN SIGN}", "!9", "!!!", None
    slugs = ["_1950_tram_no_7", "lani_k", "_9", "", None]
    assert evaluate(fn.slugify("v"), "v string", *names) == slugs


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=50))
def test_slugify_matches_slugify_name_and_is_idempotent(texts):
    slugs = [fn.slugify_name(text) for text in texts]
    assert evaluate(fn.slugify("v"), "v string", *texts, *slugs) == slugs * 2


@pytest.mark.parametrize(
    ("url", "host", "path", "source"),
    [
        ("https://a.example:81/x/y/?source=s&b=1", "a.example:81", "x/y/", "s"),
        ("http://a.example/x#top", "a.example", "x#top", None),
        ("a.example?utm_source=m%20n", "a.example", "", "m%20n"),
        ("a.example", "a.example", "a.example", None),
        ("android-app://b.example/z?source=", "b.example", "/b.example/z", None),
        (None, None, None, None),
    ],
)
def test_url_parts(url, host, path, source):
    parts = F.struct(
        fn.url_host("u"), fn.url_path("u"), fn.url_parameter("u", "source")
    )
    assert evaluate(parts, "u string", url) == [(host, path, source)]


def test_haversine_distance():
    miles_per_degree = 3961 * math.pi / 180
    schema = "a double, b double, c double, d double"
    rows = (5.0, 5.0, 5.0, 5.0), (0.0, 179.5, 0.0, -179.5), (8.0, 2.0, -8.0, -178.0)
    miles = evaluate(fn.haversine_distance("a", "b", "c", "d"), schema, *rows)
    assert miles == pytest.approx([0, miles_per_degree, 180 * miles_per_degree])
    km_expr = fn.haversine_distance("a", "b", "c", "d", unit="km")
    assert evaluate(km_expr, schema, rows[1], (None, 0.0, 0.0, 0.0)) == [
        pytest.approx(miles_per_degree * 1.60934),
        None,
    ]


def test_functions_match_reference_values():
    paris_to_amsterdam = 48.864716, 2.349014, 52.379189, 4.899431
    examples = F.struct(
        F.rint(fn.haversine_distance(*paris_to_amsterdam)),
        F.rint(fn.haversine_distance(*paris_to_amsterdam, unit="km")),
        fn.width_bucket(399_999.99, 200_000, 600_000, 4),
        fn.width_bucket(400_000, 200_000, 600_000, 4),
        fn.surrogate_key(["'a'", "'b'", "'c'"]),
    )
    assert evaluate(examples, "v int", 0) == [
        (267, 430, 2, 3, "7b193b3d33184464106f41ddf733783b")
    ]
