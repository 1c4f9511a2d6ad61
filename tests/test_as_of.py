"""Rollups of earlier rows only, on small made-up tables."""

from pyspark.sql import functions as F

from riskfold.operators.as_of import rollup_before
from riskfold.operators.rollup import RollupSpec

PAYMENTS = RollupSpec("PAID", (("amount", ("count", "sum", "mean", "max")),))
CHECKS = RollupSpec("SEEN", (("score", ("min", "mean")),))


def test_only_earlier_rows_of_other_loans_count(spark):
    asked = spark.createDataFrame([(1, 10, -5), (1, 11, -3), (2, 20, -9), (None, 30, 0)], "who long, loan long, day int")
    payments = spark.createDataFrame(
        [(1, 10, -8.0, 4.0), (1, 11, -6.0, 2.0), (1, 11, -6.0, 2.0), (1, 12, -5.0, None), (1, None, -4.0, 7.0), (1, 12, None, 99.0),
         (2, 21, -9.0, 5.0), (None, 31, -9.0, 5.0)],
        "who long, loan long, paid double, amount double",
    )
    checks = spark.createDataFrame([(1, -4, 3), (1, -4, 6), (2, -10, None)], "who long, seen int, score int")
    parts = [(payments, F.col("paid"), PAYMENTS), (checks, F.col("seen"), CHECKS)]
    found = {r.loan: tuple(r)[3:] for r in rollup_before(asked, parts, "who", "loan", "day").collect()}
    nothing = (None, None, None, None)
    assert found == {
        10: (2, 4.0, 2.0, 2.0, None, None),  # its own payment is left out, repeated ones count twice
        11: (2, 11.0, 5.5, 7.0, 3, 4.5),  # a row without an amount counts as a row, not as a value
        20: (*nothing, None, None),  # a payment on the day itself is not earlier
        30: (*nothing, None, None),
    }


def test_history_is_shuffled_once(spark, capsys):
    asked = spark.createDataFrame([(1, 10, -5, "x")], "who long, loan long, day int, note string").hint("merge")
    payments = spark.createDataFrame([(1, 11, -8.0, 4.0)], "who long, loan long, paid double, amount double")
    found = rollup_before(asked, [(payments, F.col("paid"), PAYMENTS)], "who", "loan", "day")
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the history, and the days asked for
    assert found.first().note == "x"
