"""Erasing users removes all of their rows and no others."""

import datetime as dt

from nightjar.operators.erasure import erase_users
from nightjar.sources.store import read_features, write_features


def test_only_rows_of_the_users_go(spark, scratch_dir):
    days = [dt.date(2024, 10, 1), dt.date(2024, 11, 1), dt.date(2024, 12, 1)]
    rows = [("USER_1", days[0], 1), ("user_1", days[0], 2), ("USER_2", days[0], None), ("USER_2", days[1], 4), ("USER_1 ", days[2], 5), (None, days[1], 6)]
    path = f"{scratch_dir}/features"
    write_features(spark.createDataFrame(rows, "user_id string, snapshot_date date, x long"), path, "snapshot_date")
    ids = spark.createDataFrame([(" user_1",), ("USER_1",), ("unknown",), (None,)], "user_id string")
    report = erase_users(spark, {"t": path}, "snapshot_date", ids, days)
    assert sorted(map(tuple, report.collect())) == [("t", days[0], 3, 2, 1), ("t", days[1], 2, 0, 2), ("t", days[2], 1, 1, 0)]
    left = read_features(spark, path, "snapshot_date").select("user_id", "snapshot_date", "x").collect()
    assert sorted(map(tuple, left), key=str) == sorted([r for r in rows if r[0] in ("USER_2", None)], key=str)
    again = erase_users(spark, {"t": path}, "snapshot_date", ids, days)
    assert [r["rows_erased"] for r in again.collect()] == [0, 0, 0]
