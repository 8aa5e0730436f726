"""Weekly metrics on single days (amounts invented for the tests)."""

from decimal import Decimal

from shelfmetrics.functions.metrics import potential_low_stock_impact


def test_a_day_without_stock_value_adds_nothing_to_low_stock_impact(spark):
    days = [(1, Decimal("9.50"), Decimal("2.25")), (1, Decimal("4.00"), None), (0, Decimal("7.00"), Decimal("1.00"))]
    df = spark.createDataFrame(days, "low_stock_flg int, sales_amt decimal(12,2), stock_on_hand_amt decimal(12,2)")
    assert df.agg(potential_low_stock_impact()).first()[0] == Decimal("7.25")
    assert df.where("stock_on_hand_amt is null").agg(potential_low_stock_impact()).first()[0] == 0
