"""Weights of the stock forecast, learned from errors of any size."""

from pyspark.sql import functions as F

from zaiko.operators.forecast import learned_weights


def test_errors_of_huge_and_of_small_quantities_count_alike(spark):
    # Made-up counts: one huge quantity is best forecast by its mean, many small ones by their last count.
    rows = [(10.0, 30.0, 10)] * 50 + [(1e18, 2e18, 2 * 10**18)]
    known = F.struct("last", "mean")
    frame = spark.createDataFrame(rows, "last double, mean double, actual long")
    assert learned_weights(frame, known, F.col("actual"))[False] == (0.0, 1.0)
    assert learned_weights(frame.where("last < 100"), known, F.col("actual"))[False] == (1.0, 1.0)
