from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from quoteloom.functions import cells
from tests.compare import assert_same_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Yield an assertion helper. Each case is an input string followed by the expected output of each function."""
    spark.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_outputs(functions, cases):
        input_df = spark.createDataFrame([case[:1] for case in cases], "text string")
        assert_same_rows(
            input_df.select(
                "text", *(function(col("text")) for function in functions)
            ).collect(),
            cases,
        )

    yield assert_outputs
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parses_dates(check):
    expected_date = date(2024, 1, 2)
    invalid_dates = [
        "31/02/2024",
        "29/02/2023",
        "2024-01-02",
        "02/01/24",
        "02/01/0000",
        "02/01/2024\n",
        " 02/01/2024",
        "",
        None,
    ]
    check(
        [cells.parse_padded_date, cells.parse_loose_date],
        [
            ("02/01/2024", expected_date, expected_date),
            ("2/1/2024", None, expected_date),
            ("29/02/2024", date(2024, 2, 29), date(2024, 2, 29)),
            *((text, None, None) for text in invalid_dates),
        ],
    )


def test_only_lenient_parser_accepts_nan_and_infinity_variants(check):
    spellings = {
        "nan": math.nan,
        " NAN ": math.nan,
        "inf": math.inf,
        "+INF": math.inf,
        "-infinity": -math.inf,
    }
    spellings |= dict.fromkeys(["-nan", "infin", "1.5d"])
    cases = [(text, value, None) for text, value in spellings.items()]
    check(
        [cells.parse_lenient_double, cells.parse_double],
        [*cases, ("1e3", 1000.0, 1000.0)],
    )


def test_parses_numbers(check):
    check(
        [cells.parse_double, cells.parse_volume],
        [
            ("1200", 1200.0, 1200),
            ("1200.0", 1200.0, 1200),
            (" +7. ", 7.0, 7),
            ("-12.9", -12.9, -12),
            ("-.5", -0.5, 0),
            ("1e3", 1000.0, None),
            ("9007199254740993", 9007199254740992.0, 9007199254740993),
            ("-9223372036854775808.9", -(2.0**63), -(2**63)),
            ("9223372036854775808", 2.0**63, None),
            ("NaN", math.nan, None),
            ("-Infinity", -math.inf, None),
            *(
                (text, None, None)
                for text in [
                    "1,200",
                    "1.5d",
                    "0x1p3",
                    "1_000",
                    "1 2",
                    "-",
                    ".",
                    "1e",
                    "１",
                    "",
                    None,
                ]
            ),
        ],
    )


def test_parses_price_changes(check):
    check(
        [
            cells.change_magnitude,
            cells.has_change_shape,
            cells.change_amount,
            cells.change_percent,
        ],
        [
            ("0.35(1.18 %)", 0.35, True, 0.35, 1.18),
            ("-0.35(-1.18 %)", 0.35, True, -0.35, -1.18),
            ("0(0.00%)", 0.0, True, 0.0, 0.0),
            ("+1.5(+1.25 %)", 1.5, False, None, None),
            ("1.5 (1.25 %)", 1.5, False, None, None),
            ("1,5(1,25 %)", 1.0, False, None, None),
            ("1.2.3(4 %)", None, True, None, 4.0),
            ("--", None, False, None, None),
            ("", None, False, None, None),
            (None, None, None, None, None),
        ],
    )
