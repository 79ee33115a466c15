"""Every check passes on clean builds and reports a planted fault."""

import datetime as dt

from ledgerloom.operators import checks


def test_keys_are_dealt_out_before_they_are_counted(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("if(id = 7, 8, id) as key")  # made up: one key occurs twice
    repeated = checks._repeated_keys(rows, "t", "key")
    assert [(r.key_value, r.row_count) for r in repeated.collect()] == [("8", 2)]
    read = repeated._jdf.queryExecution().sparkPlan().toString().split("Repartition")[-1].split("REPARTITION_BY_COL")[-1]
    assert "Range" in read and "Aggregate" not in read
