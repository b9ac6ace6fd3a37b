from datetime import date

import pytest
from pyspark.sql import functions as F

from shrinkfit.functions import calendar, statistics, text
from shrinkfit.functions.sql_text import double, quoted
from shrinkfit.sources.tables import create_small_df


def evaluate(spark, function, dtype, values):
    df = create_small_df(spark, [(value,) for value in values], f"value {dtype}")
    return dict(
        zip(values, (row[0] for row in df.select(function(F.col("value"))).collect()))
    )


CASES = {
    "integers": (
        text.parse_integer,
        "string",
        {
            "7": 7,
            " +007 ": 7,
            "-9223372036854775808": -(2**63),
            "9223372036854775808": None,
            "0" * 30 + "1": 1,
        }
        | dict.fromkeys(["", " ", "+", "1 2", "1.0", "1e3", "\t1", "1\n", "１", None]),
    ),
    "decimals": (
        text.parse_decimal,
        "string",
        {"3": 3.0, " -03.50 ": -3.5}
        | dict.fromkeys(["3.", ".5", "3,5", "3e0", "3d", "NaN", "Infinity", "", None]),
    ),
    "release years": (
        text.release_year,
        "string",
        {
            "Ulba (1995)": 1995,
            "🍿 (2001🍿": 2001,
            "Ulba 3092": 309,
            "300": 30,
            "( 12 )": 12,
            "(-012)": -12,
        }
        | dict.fromkeys(
            ["Ulba (1995) ", "No Year", "(１９９５)", "(\t123)", "7", "", None]
        ),
    ),
    "bracketed years": (
        text.ends_in_bracketed_year,
        "string",
        {"Ulba (1995)": True, "(0000)": True}
        | dict.fromkeys(
            ["(1995)\n", "(1995) ", "(199)", "(１９９５)", "", None], False
        ),
    ),
    "single genres": (
        text.single_genres,
        "string",
        {
            "A|B": ["A", "B"],
            " A |A||a| ": ["A", "a"],
            "\tA": ["\tA"],
            "": [],
            None: None,
        },
    ),
    "weekdays": (
        calendar.utc_weekday,
        "bigint",
        {-1: 3, 0: 4, 1000684799: 7, 1000684800: 1, None: None}
        | {
            extreme: (extreme // 86400 + 3) % 7 + 1 for extreme in (2**63 - 1, -(2**63))
        },
    ),
    "dates": (
        calendar.utc_date,
        "bigint",
        {
            -1: date(1969, 12, 31),
            -2208988800: date(1900, 1, 1),
            253402300799: date(9999, 12, 31),
        }
        | dict.fromkeys([-2208988801, 253402300800, 2**63 - 1, None]),
    ),
    "dates and times": (
        calendar.utc_instant_text,
        "bigint",
        {
            -1: "1969-12-31T23:59:59Z",
            2**32: "2106-02-07T06:28:16Z",
            -(2**32): "1833-11-24T17:31:44Z",
        }
        | {1_600_000_000_000: "+52671-12-25T12:26:40Z", 2**63 - 1: None, None: None},
    ),
    "finite numbers": (
        statistics.is_finite,
        "double",
        {
            -1e308: True,
            float("inf"): False,
            float("-inf"): False,
            float("nan"): False,
            None: False,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_scalar_function(spark, case):
    function, dtype, expected = CASES[case]
    assert evaluate(spark, function, dtype, list(expected)) == expected


def test_split_fixed_pads_short_lines_and_keeps_remainder_in_last_field(spark):
    expected = {
        "a::b::c::d": ["a", "b", "c::d"],
        "a:::b": ["a", ":b", ""],
        "": ["", "", ""],
    }
    assert (
        evaluate(
            spark,
            lambda line: F.array(*text.split_fixed(line, "::", 3)),
            "string",
            list(expected),
        )
        == expected
    )


def test_shrunken_mean_equals_mean_at_zero_penalty(spark):
    value = F.col("value")
    df = create_small_df(spark, [(1.0,), (5.0,)], "value double")
    assert tuple(
        df.agg(
            statistics.shrunken_mean(value, 0), statistics.shrunken_mean(value, 2)
        ).first()
    ) == (3.0, 1.5)


def test_strict_rmse_is_null_if_any_row_is_unscored(spark):
    errors_df = create_small_df(spark, [(3.0,), (-3.0,), (None,)], "error double")
    rmse = statistics.strict_rmse(F.col("error"))
    assert errors_df.agg(rmse).first()[0] is None
    assert errors_df.dropna().agg(rmse).first()[0] == 3.0


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    values = [0.1 + 0.2, -1e-300, 1e22, float("inf"), None]
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{double(v)} AS {quoted(f'a.`{i}')}" for i, v in enumerate(values))
        )
        .first()
    )
    assert row.asDict() == {f"a.`{i}": value for i, value in enumerate(values)}
