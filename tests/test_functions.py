import csv
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DoubleType, FloatType

from starload.functions.casts import cast_from_string, cast_to_string
from starload.functions.names import quote_literal
from starload.functions.numbers import (
    is_number,
    parse_numeric_id,
    to_number,
    truncate_to_bigint,
    to_exact_bigint,
)
from starload.functions.text import normalize_text
from starload.functions.times import month_index, month_start, parse_time, week_start
from starload.runtime import override_session_conf
from tests import support


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    def run(function, data_type, inputs):
        with override_session_conf(spark, {"spark.sql.ansi.enabled": request.param}):
            df = support.make_frame(
                spark, f"x {data_type}", [(value,) for value in inputs]
            )
            return support.values(df.coalesce(1), function(col("x")))

    return run


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_number_parsing_matches_reference_regex(apply):
    pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    inputs = generate_all_strings("7.e-+ ", 4)
    inputs += ["007", "7.0E0", "7d", "NaN", "inf", "\t7", "7\n", "７", "0x7p0"]
    expected = [float(text) if pattern.fullmatch(text) else None for text in inputs]
    assert apply(to_number, "string", inputs) == expected
    assert apply(is_number, "string", inputs) == [
        value is not None for value in expected
    ]


def test_number_parsing_rejects_overflow(apply):
    inputs = ["1e308", "1e309", "-1e309", "9" * 400]
    assert apply(to_number, "string", inputs) == [1e308, None, None, None]
    assert apply(is_number, "string", inputs) == [True, False, False, False]


def test_parse_numeric_id_accepts_only_digits(apply):
    inputs = ["007", "9" * 18, "9" * 19, "7.0", " 7", "7\n", "-7", "", None]
    assert apply(parse_numeric_id, "string", inputs) == [7, 10**18 - 1, *[None] * 7]


def test_bigint_casts_handle_fractions_and_overflow(apply):
    numbers = [2.7, -1.5, 3.0, -(2.0**63), 2.0**63, float("inf"), float("nan"), None]
    assert apply(truncate_to_bigint, "double", numbers) == [
        2,
        -1,
        3,
        -(2**63),
        *[None] * 4,
    ]
    assert apply(to_exact_bigint, "double", numbers) == [
        None,
        None,
        3,
        -(2**63),
        *[None] * 4,
    ]


def test_parse_time_parses_valid_timestamps_without_adjustment(apply):
    cases = {
        "2021-8-8T8:8:8Z": datetime(2021, 8, 8, 8, 8, 8),
        "2021-03-14T02:30:00Z": datetime(2021, 3, 14, 2, 30),
        "2020-02-29T23:59:59Z": datetime(2020, 2, 29, 23, 59, 59),
        "1582-10-10T00:00:00Z": datetime(1582, 10, 10),
        "0001-01-02T00:00:00Z": datetime(1, 1, 2),
    }
    assert apply(parse_time, "string", cases) == list(cases.values())


def test_parse_time_returns_null_for_invalid_timestamps(apply):
    inputs = [
        "2021-02-29T00:00:00Z",
        "2021-13-01T00:00:00Z",
        "2021-01-01T24:00:00Z",
        "2021-01-01T00:00:60Z",
        "0000-01-01T00:00:00Z",
        "12021-01-01T00:00:00Z",
        "2021-01-01T00:00:00.5Z",
        "2021-01-01T00:00:00+02:00",
        "2021-01-01T00:00:00Z\n",
        "2021-01-01",
        "",
        None,
    ]
    assert set(apply(parse_time, "string", inputs)) == {None}


def test_strict_parse_time_raises_only_on_malformed_input(apply):
    assert apply(partial(parse_time, strict=True), "string", ["", None]) == [None, None]
    with pytest.raises(Exception, match="malformed time: soon"):
        apply(partial(parse_time, strict=True), "string", ["soon"])


def test_week_start_and_month_start_match_calendar(apply):
    timestamps = [datetime(2021, 1, 3, 23, 59), datetime(2021, 12, 27)]
    assert apply(week_start, "timestamp_ntz", timestamps) == [
        date(2020, 12, 28),
        date(2021, 12, 27),
    ]
    months = apply(lambda ts: month_start(month_index(ts)), "timestamp_ntz", timestamps)
    assert months == [date(2021, 1, 1), date(2021, 12, 1)]


def test_normalize_text_trims_and_collapses_only_ascii_spaces(apply):
    inputs = ["  ÉMILE   Ж ", "a\tb ", "   "]
    assert apply(normalize_text, "string", inputs) == ["émile ж", "a\tb ", ""]


@pytest.mark.parametrize(
    "kind, value, text",
    [
        ("boolean", True, "True"),
        ("boolean", None, None),
        ("float", 3.7, "3.7"),
        ("float", 0.00015, "0.00015"),
        ("double", -1e-4, "-0.0001"),
        ("double", 1e7, "10000000.0"),
        ("double", 123456789.25, "123456789.25"),
        ("decimal(10,2)", Decimal("5"), "5.00"),
        ("date", date(987, 6, 5), "0987-06-05"),
        ("timestamp_ntz", datetime(2021, 3, 14, 2, 30), "2021-03-14 02:30:00.000000"),
        (
            "timestamp_ntz",
            datetime(2021, 1, 1, 0, 0, 0, 250),
            "2021-01-01 00:00:00.000250",
        ),
        (
            "timestamp",
            datetime(2021, 7, 1, tzinfo=timezone.utc),
            "2021-07-01 00:00:00.000000",
        ),
        ("binary", b"\x00\xff", "00FF"),
        ("array<string>", ["a", None], '["a",null]'),
    ],
)
def test_cast_to_string_uses_canonical_format(apply, kind, value, text):
    assert apply(
        partial(cast_to_string, kind=DataType.fromDDL(kind)), kind, [value]
    ) == [text]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False, width=32), min_size=50)
)
@example(
    [
        1e11,
        123456789.0,
        2097152.25,
        0.0,
        -0.0,
        *(2.0**power for power in range(-149, 128)),
    ]
)
def test_floats_use_shortest_representation(apply, numbers):
    expected = [
        np.format_float_positional(np.float32(number), trim="0") for number in numbers
    ]
    assert (
        apply(partial(cast_to_string, kind=FloatType()), "float", numbers) == expected
    )


def test_floats_from_random_bits_use_shortest_representation(apply):
    numbers = (
        np.random.default_rng(0)
        .integers(2**32, size=20_000, dtype=np.uint32)
        .view("f4")
    )
    numbers = numbers[np.isfinite(numbers)]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert (
        apply(partial(cast_to_string, kind=FloatType()), "float", numbers.tolist())
        == expected
    )


def test_doubles_use_shortest_round_trip_representation(apply):
    numbers = (
        np.random.default_rng(0).integers(2**64, size=5_000, dtype=np.uint64).view("f8")
    )
    numbers = [2e23, 5e-324, 2.0**-44, *numbers[np.isfinite(numbers)].tolist()]
    formatted = apply(partial(cast_to_string, kind=DoubleType()), "double", numbers)
    assert list(map(float, formatted)) == numbers
    shortest = [np.format_float_positional(number, trim="0") for number in numbers]
    assert [len(text.strip("-0.")) for text in formatted] == [
        len(text.strip("-0.")) for text in shortest
    ]


@pytest.mark.parametrize(
    "kind, readings",
    [
        ("int", {" +7 ": 7, "2147483648": None, "7.0": None, "\t7": None, " ": None}),
        (
            "boolean",
            {" tRUe ": True, "FALSE": False, "t": None, "1": None, "yes": None},
        ),
        ("float", {"1.5": 1.5, "1e39": None, "NaN": None}),
        (
            "decimal(10,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "1.00499999999999999999999999999999999999999": Decimal("1.00"),
                "99999999.994": Decimal("99999999.99"),
                "99999999.995": None,
                "12E-1": Decimal("1.20"),
                "0e99": Decimal(0),
                "1e-999999999": Decimal(0),
                "1e999999999": None,
                "1,5": None,
            },
        ),
        ("array<int>", {"[1,null]": [1, None], "[1": None}),
    ],
)
def test_cast_from_string_parses_strictly(apply, kind, readings):
    converted = apply(
        partial(cast_from_string, kind=DataType.fromDDL(kind)), "string", readings
    )
    assert dict(zip(readings, converted)) == readings


def test_quote_literal_round_trips_through_sql(spark):
    text = "it's a \\ and a \\' too"
    assert spark.sql(f"SELECT {quote_literal(text)}").first()[0] == text
