"""Approximate jobs stay within their stated error of the exact answers."""


def test_profile_table_matches_brute_force(spark):
    from shoplake.plans.quality import profile_table
    # made-up rows: nulls, a repeated row and a column with mostly one value
    rows = [(1, "a", None), (1, "a", None), (2, None, 5.0), (3, "b", 5.0), (4, "b", 5.0), (5, "c", 7.5)]
    df = spark.createDataFrame(rows, "k int, s string, x double")
    got = {r["column_name"]: r for r in profile_table("t", df).collect()}
    n = len(rows)
    for i, c in enumerate(df.columns):
        values = [r[i] for r in rows]
        distinct = len(set(values))
        nulls = sum(v is None for v in values)
        r = got[c]
        assert (r["rows"], r["nulls"], r["distinct_values"], r["repeats"]) == (n, nulls, distinct, n - distinct)
        assert r["flagged"] == (nulls > 0 or (n - distinct) > 0.1 * n)
        assert r["duplicate_rows"] == n - len(set(rows))
    assert got["k"]["data_type"] == "int" and got["x"]["data_type"] == "double"
