from decimal import Decimal

from pyspark.sql import functions as F

from closebooks.functions import fixed_description, format_amount, format_date, period_label, \
    strip_special, strip_zeros


def test_strip_zeros_and_special(spark):
    # Made-up values covering zeros, letters and symbols.
    df = spark.createDataFrame([("00120", "Café-O'Neil #1_x"), ("000", "a\tb–c/d"),
                                ("P-01", None), (None, "&#/")], "v string, d string")
    out = df.select(strip_zeros("v").alias("z"), strip_special("d").alias("s")).collect()
    assert [r.z for r in out] == ["120", "0", "P-01", None]
    assert [r.s for r in out] == ["CaféO'Neil 1x", "abcd", None, ""]


def test_format_amount_masks(spark):
    vals = [Decimal("0"), Decimal("0.5"), Decimal("-0.5"), Decimal("-1234.567"),
            Decimal("12345678901"), None]
    df = spark.createDataFrame([(v,) for v in vals], "x decimal(20,4)")
    out = [r.t for r in df.select(format_amount("x", 10, 2).alias("t")).collect()]
    assert out == [".00".rjust(14), ".50".rjust(14), "-.50".rjust(14), "-1234.57".rjust(14),
                   "#" * 14, None]


def test_fixed_description_and_dates(spark):
    df = spark.createDataFrame([("x" * 60,), ("ab  ",), ("",), (None,), ("#&",)], "d string")
    out = df.select(fixed_description("d").alias("f"),
                    fixed_description("d", clean=True).alias("c")).collect()
    assert out[0].f == "x" * 50
    assert out[1].f == "ab  ".ljust(50)
    assert out[2].f is None and out[3].f is None
    assert out[4].c is None
    d = spark.createDataFrame([("2024-02-09", 3)], "d string, n int").select(
        F.to_date("d").alias("d"), "n")
    r = d.select(format_date("d", "MM/DD/YYYY").alias("a"), format_date("d", "DDMMYYYY").alias("b"),
                 period_label("n").alias("p")).first()
    assert (r.a, r.b, r.p) == ("02/09/2024", "09022024", "03")
