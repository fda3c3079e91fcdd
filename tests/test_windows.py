"""Training windows: the worked example of ten values, and the multivariate form."""

from tessera.plans import delay_series as DS


def test_windows_of_ten_values(spark):
    # Ten made-up values, window 5, horizon 2: four windows.
    df = spark.createDataFrame([("s", i, float(10 * i)) for i in range(1, 11)], "k string, t int, v double")
    got = sorted((r["start_t"], r["inputs"], r["target"]) for r in DS.make_windows(df, "k", "t", "v", 5, 2).collect())
    assert got == [
        (1, [10.0, 20.0, 30.0, 40.0, 50.0], 70.0),
        (2, [20.0, 30.0, 40.0, 50.0, 60.0], 80.0),
        (3, [30.0, 40.0, 50.0, 60.0, 70.0], 90.0),
        (4, [40.0, 50.0, 60.0, 70.0, 80.0], 100.0),
    ]


def test_multivariate_windows_keep_target_apart(spark):
    rows = [("s", i, float(i), float(-i), float(100 + i)) for i in range(1, 9)] + [("short", 1, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, a double, b double, y double")
    got = DS.make_windows_multi(df, "k", "t", ["a", "b"], "y", 3, 2).orderBy("start_t").collect()
    assert [r["start_t"] for r in got] == [1, 2, 3, 4]
    assert [(x["a"], x["b"]) for x in got[0]["inputs"]] == [(1.0, -1.0), (2.0, -2.0), (3.0, -3.0)]
    assert [r["target"] for r in got] == [105.0, 106.0, 107.0, 108.0]
    assert all(r["k"] == "s" for r in got)
