import datetime as dt
from decimal import Decimal

from closebooks.operators.currency import effective_date, missing_inverse_pairs, \
    rate_snapshot, resolve_rates

D = dt.date
SCHEMA = ("from_currency string, to_currency string, conversion_type string, "
          "user_conversion_type string, conversion_date date, conversion_rate decimal(20,12)")


def rates(spark):
    rows = [
        ("EUR", "USD", "1001", "Period End", D(2020, 1, 31), Decimal("1.10")),
        ("EUR", "USD", "Corporate", "Corporate", D(2020, 2, 15), Decimal("1.20")),
        ("EUR", "USD", "Spot", "Spot", D(2020, 2, 15), Decimal("1.21")),
        ("GBP", "USD", "Corporate", "Corporate", D(2020, 2, 10), Decimal("1.25")),
        ("GBP", "USD", "Spot", "Spot", D(2020, 2, 10), Decimal("1.26")),
        ("GBP", "USD", "Corporate", "Corporate", D(2020, 3, 1), Decimal("1.40")),
        ("USD", "JPY", "Corporate", "Corporate", D(2020, 2, 1), Decimal("125")),
        ("CHF", "USD", "Corporate", "Corporate", D(2020, 2, 1), None),
        ("USD", "SEK", "Corporate", "Corporate", D(2020, 2, 1), Decimal("0")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_three_tiers(spark):
    req = spark.createDataFrame(
        [(c, "USD", D(2020, 2, 29)) for c in ("EUR", "GBP", "JPY", "USD", "INR", "CHF", "SEK")],
        "from_currency string, to_currency string, as_of date")
    got = {r.from_currency: (r.rate, r.tier) for r in resolve_rates(req, rates(spark)).collect()}
    assert got["EUR"] == (Decimal("1.100000000000"), 1)
    assert got["GBP"] == (Decimal("1.260000000000"), 2)
    assert got["JPY"] == (Decimal("0.008000000000"), 3)
    assert got["USD"] == (Decimal("1.000000000000"), 0)
    assert got["INR"] == (None, None)
    assert got["CHF"] == (None, None)
    assert got["SEK"] == (None, None)


def test_snapshot_with_inverses(spark):
    snap = rate_snapshot(rates(spark), D(2020, 2, 29), "Corporate", "Corporate").collect()
    got = {(r.fromcurrency, r.tocurrency): r.exchangerate for r in snap}
    assert got[("EUR", "USD")] == Decimal("1.20000000")
    assert got[("GBP", "USD")] == Decimal("1.25000000")
    assert got[("USD", "JPY")] == Decimal("125.00000000")
    assert got[("USD", "EUR")] == Decimal("0.83333333")
    assert got[("USD", "GBP")] == Decimal("0.80000000")
    assert got[("JPY", "USD")] == Decimal("0.00800000")
    assert ("SEK", "USD") not in got and ("USD", "CHF") not in got
    assert all(r.date == D(2020, 2, 29) for r in snap)
    assert rate_snapshot(rates(spark), D(2020, 2, 29), "Period End").count() == 0


def test_effective_dates_and_missing_pairs(spark):
    assert effective_date(D(2020, 3, 31), "LAST", D(2025, 1, 1)) == D(2020, 2, 29)
    assert effective_date(D(2020, 3, 31), "FIRST", D(2025, 1, 1)) == D(2020, 3, 1)
    assert effective_date(None, None, D(2025, 1, 1)) == D(2025, 1, 1)
    pairs = {(r.from_currency, r.to_currency): r.quotes
             for r in missing_inverse_pairs(rates(spark)).collect()}
    assert pairs[("EUR", "USD")] == 3 and pairs[("GBP", "USD")] == 3
