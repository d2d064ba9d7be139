"""Tests for column expressions against exact arithmetic and Python's built-in parsers."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgesight.functions import display, json_values, names, rounding, scores, times
from tests import by_hand
from tests.support import collect_rows

few_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(function, types: str, inputs) -> list:
        dtypes = types.split()
        data = [
            (n, *(row if len(dtypes) > 1 else [row])) for n, row in enumerate(inputs)
        ]
        schema = ", ".join(
            ["n int", *[f"c{index} {dtype}" for index, dtype in enumerate(dtypes)]]
        )
        df = spark.createDataFrame(data, schema)
        result_col = function(*map(F.col, df.columns[1:])).alias("result")
        return [
            row["result"]
            for row in collect_rows(df.select("n", result_col).orderBy("n"))
        ]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(function, types: str, cases: dict) -> None:
        assert dict(zip(cases, evaluate(function, types, cases), strict=True)) == cases

    return assert_cases


def wrap_in_struct(function):
    return lambda *columns: F.struct(*function(*columns).values())


def round_decimal_half_up(value: Decimal, quantum: str) -> Decimal:
    return value.quantize(Decimal(quantum), ROUND_HALF_UP)


def test_compact_number_boundary_values(check):
    cases = {
        None: "—",
        -5000: "-5000",
        999: "999",
        1000: "1.0K",
        1150: "1.1K",
        1250: "1.3K",
    }
    cases |= {999_999: "1000.0K", 1_000_000: "1.0M", 2_147_483_647: "2147.5M"}
    check(display.compact_number, "long", cases)


def test_compact_number_rounds_exact_floating_point_quotient(check):
    cases = {
        n: f"{round_decimal_half_up(Decimal(n / unit), '0.1')}{suffix}"
        for unit, suffix in ((1_000, "K"), (1_000_000, "M"))
        for n in range(unit, 200 * unit, unit // 20)
    }
    check(display.compact_number, "long", cases)


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**12)), min_size=50
    )
)
def test_division_rounds_half_away_from_zero(check, pairs):
    small_pairs = product(range(-9, 10), range(1, 7))
    cases = {
        (n, d): int(round_decimal_half_up(Decimal(n) / d, "1"))
        for n, d in [*pairs, *small_pairs]
    }
    check(rounding.divide_rounded, "long long", cases | {(1, 0): None})


def test_health_score_matches_decimal_rounding_at_ties(check):
    def compute_expected_score(stars, merge_rate, days) -> float:
        speed_score = 10 if days is None else max(30 - Decimal(str(days)), 0)
        merge_score = Decimal(str(50 if merge_rate is None else merge_rate)) / 2
        return float(
            round_decimal_half_up(
                Decimal(stars or 0) / 100 + merge_score + speed_score, "0.01"
            )
        )

    inputs = product(
        [None, -9_000, 0, 6_000, 2**31 - 1],
        [None, 100.0, *[n / 100 for n in range(0, 10_000, 37)]],
        [None, -0.07, 1.75, 29.99, 30.0, 45.5],
    )
    cases = {row: compute_expected_score(*row) for row in inputs} | {
        (6_000, 66.67, 1.75): 121.59
    }
    check(scores.health_score, "int double double", cases)


def test_health_band_uses_unrounded_score(evaluate):
    gauge = wrap_in_struct(display.health_gauge)
    actual = evaluate(gauge, "double", [None, -0.5, 39.99, 40.0, 69.5, 70.0, 250.5])
    assert [tuple(row.values()) for row in actual] == [
        (None, None, None),
        (0, 0, "Needs Attention"),
        (39.99, 40, "Needs Attention"),
        (40, 40, "Fair"),
        (69.5, 70, "Fair"),
        (70, 70, "Healthy"),
        (100, 251, "Healthy"),
    ]


def test_growth_delta_rounds_half_toward_positive_infinity(evaluate):
    delta = wrap_in_struct(display.growth_delta)
    actual = evaluate(
        delta, "double int", [(7.5, 10), (12.5, 10), (10.0, 10), (3.25, None)]
    )
    assert [tuple(row.values()) for row in actual] == [
        (-2.5, "down", 2),
        (2.5, "up", 3),
        (0, "up", 0),
        (3.25, "up", 3),
    ]


def test_parse_api_time_requires_valid_timestamp_in_exact_format(check):
    valid = ["2024-02-29T23:59:59", "0001-01-01T00:00:00", "1582-10-10T01:02:03"]
    valid += ["2024-03-10T02:30:00", "9999-12-31T23:59:59"]
    invalid = [
        None,
        "",
        "2023-02-29T00:00:00Z",
        "2024-01-02T24:00:00Z",
        "2024-01-02T23:59:60Z",
    ]
    invalid += ["2024-01-02T03:04:05", "2024-01-02 03:04:05Z", "2024-01-02T03:04:05z"]
    invalid += [
        "2024-01-02T03:04:05Z\n",
        "0000-01-01T00:00:00Z",
        "٢٠٢٤-01-02T03:04:05Z",
    ]
    cases = {
        f"{text}Z": datetime.fromisoformat(text) for text in valid
    } | dict.fromkeys(invalid)
    check(times.parse_api_time, "string", cases)


def test_date_truncation_uses_utc(check):
    monday_micros = 1_704_067_200_000_000
    cases = {
        -1: [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
        monday_micros - 1: [date(2023, 12, 31), date(2023, 12, 25), date(2023, 12, 1)],
        monday_micros: [date(2024, 1, 1)] * 3,
    }
    trunc_functions = (times.utc_day, times.utc_week, times.utc_month)
    check(
        lambda micros: F.array(
            *[trunc(F.timestamp_micros(micros)) for trunc in trunc_functions]
        ),
        "long",
        cases,
    )


def test_parse_array_requires_exactly_one_json_array(check):
    # The malformed bodies are synthetic test data.
    bodies = [
        None,
        "",
        " ",
        "[]",
        " [1, null] \n",
        "[[]]",
        "{}",
        "null",
        '"[]"',
        "[1",
        "[1]]",
    ]
    bodies += [
        "[1],2",
        "[1],2]",
        "[1] x",
        "[1][2]",
        "[1,]",
        "[01]",
        "[+1]",
        "[.5]",
        "['a']",
    ]
    bodies += [
        "[NaN]",
        "[Infinity]",
        '["a\nb"]',
        '["\\x"]',
        "[1]/**/",
        "\ufeff[1]",
        "[1e400]",
    ]
    bodies += [f"[{'9' * 60}]", '[{"a":{"b":[{}]}}]', '["\\ud800"]']
    parsed = {body: by_hand.parse(body) for body in bodies}
    cases = {
        body: len(v) if isinstance(v, list) else None for body, v in parsed.items()
    }
    check(
        lambda body: F.array_size(json_values.parse_array(body, F.isnull)),
        "string",
        cases,
    )


def test_extract_number_accepts_numeric_strings_and_rejects_non_finite(check):
    cases = {"5": 5, "-2.5e1": -25, '"12"': 12, '"1E2"': 100, "0.1": 0.1, "1e-400": 0}
    cases |= {"9" * 50: 1e50, str(math.pi): math.pi}
    cases |= dict.fromkeys(
        ["1e400", '"1e400"', '" 1"', '"1\\n"', '"01"', '"1."', '"NaN"', '"1d"']
    )
    cases |= dict.fromkeys(["true", "null", "[1]", "{}", '""'])

    def parse_number(text):
        body = F.concat(F.lit('{"n":'), text, F.lit("}"))
        return json_values.parse_value(
            body, lambda value: json_values.extract_number(value, "n")
        )

    check(parse_number, "string", cases)


def test_loose_name_only_trims_spaces_and_lowercases_ascii(check):
    check(
        names.loose_name,
        "string",
        {" Ann Lee ": "ann lee", "\tZOË": "\tzoË", None: None},
    )


def test_folded_name_normalizes_case_accents_and_separators(check):
    cases = dict.fromkeys(
        ["Zoë Lée", "zoe\u0308-le\u0301e", "ZOE_LEE ", "zoe lee"], "zoelee"
    )
    check(names.folded_name, "string", cases | {"Пётр": "петр", "李 雷": "李雷"})
