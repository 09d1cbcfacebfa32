from decimal import Decimal

from pyspark.sql import functions as F

from lockpulse.functions.rates import hundredths_to_rate, mean_hundredths, mean_of_hundredths, pct


def test_pct_is_exact_half_up(spark):
    rows = [(23, 160), (201, 20000), (10000, 200000001), (4, 3), (2, 3), (1, 0), (5, None), (0, 7), (1, 8)]
    df = spark.createDataFrame(rows, "n bigint, d bigint").select(pct("n", "d").alias("p"))
    got = [r.p for r in df.collect()]
    assert got == [
        Decimal("14.38"), Decimal("1.01"), Decimal("0.00"), Decimal("133.33"), Decimal("66.67"),
        Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("12.50"),
    ]
    assert df.schema["p"].dataType.simpleString() == "decimal(20,2)"


def test_means_round_half_up(spark):
    df = spark.createDataFrame([(4, 3), (1, 3), (3, 3), (1, 8)], "s bigint, k bigint")
    got = df.select(hundredths_to_rate(mean_hundredths("s", "k")).alias("m")).collect()
    assert [r.m for r in got] == [Decimal("1.33"), Decimal("0.33"), Decimal("1.00"), Decimal("0.13")]
    rates = spark.createDataFrame([(13333 + 6667, 2), (1, 2)], "s bigint, k bigint")
    got = rates.select(hundredths_to_rate(mean_of_hundredths("s", "k")).alias("m")).collect()
    assert [r.m for r in got] == [Decimal("100.00"), Decimal("0.01")]


def test_no_double_rounding_through_floats(spark):
    df = spark.range(1, 2000).select(F.col("id").alias("n"), F.lit(160).cast("bigint").alias("d"))
    got = {r.n: r.p for r in df.select("n", pct("n", "d").alias("p")).collect()}
    for n, p in got.items():
        exact = Decimal(100 * n) / Decimal(160)
        assert p == exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
