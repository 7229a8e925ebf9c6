"""Tests for string parsing, rounding and date periods."""

from datetime import date

import pytest

from routebeat import Period, functions
from routebeat.sources.tables import local_table
from tests.support.tables import assert_rows

EXAMPLES = {
    "number": {
        " -1.5e1 ": -15.0,
        ".5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(["1,5", "NaN", "1e400", "1d", "1\n", "", None]),
    },
    "integer": {
        "007": 7,
        "600.5": 601,
        "-2.5": -3,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "3a", "\u0663"]),
    },
    "clock_seconds": {
        "25:30:00": 91800,
        "5:00:00": 18000,
        "1:2:3:4": 3723,
        "2000000000:0:0": 72 * 10**11,
        "05:00": None,
    },
    "compact_date": {
        "99991231": date(9999, 12, 31),
        **dict.fromkeys(["20260231", "2025-06-01", " 20250601", "00000101"]),
    },
    "folded": {" Precipitação ": "PRECIPITACAO", "Co\u0301digo": "CODIGO"},
}


@pytest.mark.parametrize("reader", EXAMPLES)
def test_parsers_return_value_or_null(spark, reader):
    df = local_table(
        spark, "cell string", [{"cell": cell} for cell in EXAMPLES[reader]]
    )
    assert_rows(
        df.selectExpr("cell", getattr(functions, reader)("cell")),
        EXAMPLES[reader].items(),
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    cases = [("2.4999999999D", 0), ("-2.5D", 0), ("1.005D", 2)]
    assert_rows(
        spark.range(1).selectExpr(*(functions.rounded(*args) for args in cases)),
        [(3.0, -3.0, 1.01)],
    )


def test_literal_escapes_special_characters(spark):
    strings = ["it's", "back\\slash", "' OR true --", "line\nbreak"]
    assert spark.range(1).selectExpr(functions.literal(strings)).first()[0] == strings


@pytest.mark.parametrize(
    "ends", [(None, "2025-06-01"), ("2025-06-01", "soon"), ("2025-06-02", "2025-06-01")]
)
def test_period_rejects_invalid_bounds(ends):
    with pytest.raises(ValueError):
        Period(*ends)


def test_optional_period_requires_both_bounds():
    assert Period.optional("2025-06-01", None) is None
    assert Period.optional("2025-06-01", "2025-06-01").n_days == 1


def test_period_splits_by_month_and_rolls_forward():
    period = Period("2027-12-15", "2028-01-10")
    assert period.months() == [
        Period("2027-12-15", "2027-12-31"),
        Period("2028-01-01", "2028-01-10"),
    ]
    assert period.rolled() == Period("2028-01-01", "2028-02-29")
