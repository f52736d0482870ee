"""Upserts and the type 1 merge against results worked out by hand. All rows are made up."""

from shoplake.operators import tables as T
from shoplake.operators.merges import merge_type1

ROW = "id long, name string, made string, stamp string"


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*(columns or df.columns)).collect())


def test_upserts(spark):
    stored = spark.createDataFrame([(1, "a", "old", "then"), (2, "b", "old", "then"), (3, None, "old", "then")], ROW)
    news = spark.createDataFrame([(2, "B", "new", "x"), (3, None, "new", "x"), (4, "d", "new", "x")], ROW)
    assert rows(T.upsert(stored, news, "id")) == [
        (1, "a", "old", "then"), (2, "B", "new", "x"), (3, None, "new", "x"), (4, "d", "new", "x")]
    assert rows(T.upsert_changed(stored, news, "id", ["name"], ["made"], "stamp", "now")) == [
        (1, "a", "old", "then"), (2, "B", "old", "now"), (3, None, "old", "then"), (4, "d", "new", "now")]


def test_type1_merge(spark):
    times = "cast('{0}' as timestamp_ntz) {1}"
    dim = spark.createDataFrame([(7, 1, "a", True), (8, 2, "b", True), (6, 2, "before b", False)],
                                "key long, id long, name string, is_current boolean").selectExpr(
        "*", *[times.format("2023-01-01", c) for c in ("effective_date", "end_date", "created_at", "updated_at")])
    snapshot = spark.createDataFrame([(2, None), (3, "c")], "id long, name string")
    merged = merge_type1(dim, snapshot, "id", "key", ["name"], "2023-02-01")
    got = {(r["id"], r["is_current"]): r for r in merged.collect()}
    assert {k: (r["name"], r["created_at"].month, r["updated_at"].month) for k, r in got.items()} == {
        (1, True): ("a", 1, 1), (2, True): (None, 1, 2), (2, False): ("before b", 1, 1), (3, True): ("c", 2, 2)}
    assert got[1, True]["key"] == 7 and got[2, True]["key"] == 8 and got[3, True]["key"] > 8
