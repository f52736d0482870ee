"""Business rules on small rows built here (all values are made up for the tests)."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from shoplake.functions.cleanse import arrival_date, clean_quantity
from shoplake.functions.ids import first_digits_id, strict_id
from shoplake.functions.numeric import round_ratio, round_row_mean, units
from shoplake.operators.ranking import global_rank
from shoplake.operators.tables import upsert_changed
from shoplake.plans import dimensions as D
from shoplake.plans import facts as FX

AS_OF = dt.datetime(2024, 2, 1)


def test_strict_and_first_digit_ids(spark):
    rows = spark.createDataFrame([(v,) for v in ["USER007", "user7", "xUSER7", "7", "USER99999999999", None]], "v string")
    got = [r[0] for r in rows.select(strict_id("v", "USER")).collect()]
    assert got == [7, None, None, None, None, None]
    camp = spark.createDataFrame([(v,) for v in ["CAMPAIGN0042", "CAMPAIGN(42)", "CAMPAIGN 42", "42", "a42b7", "none"]],
                                 "v string")
    assert [r[0] for r in camp.select(first_digits_id("v")).collect()] == [42, 42, 42, 42, 42, None]


def test_clean_quantities(spark):
    rows = spark.createDataFrame([(v,) for v in ["-3", "2.5kg", " 2 pcs ", "some", None, "4000", "99999999999"]],
                                 "v string")
    assert [r[0] for r in rows.select(clean_quantity("v")).collect()] == [3, 25, 2, None, None, 4000, None]


def test_arrival_dates(spark):
    d = dt.date(2024, 1, 6)
    rows = spark.createDataFrame([(d, v) for v in ["3days", "3 days", "3Days ", "soon", None, "2024-01-20",
                                                   "2023-02-30", "3days\n"]] + [(None, "1days")],
                                 "d date, v string")
    got = [r[0] for r in rows.select(arrival_date("v", "d")).collect()]
    assert got == [dt.date(2024, 1, 9), None, None, None, None, dt.date(2024, 1, 20), None, None, None]


def test_calendar(spark):
    cal = D.dim_date(spark, "2020-01-01", "2025-12-31")
    assert cal.count() == 2192
    row = {r["full_date"]: r for r in cal.where(F.col("full_date").isin(
        dt.date(2021, 1, 1), dt.date(2024, 1, 7))).collect()}
    assert row[dt.date(2021, 1, 1)]["week"] == 53
    assert row[dt.date(2024, 1, 7)]["day_of_week"] == 0 and row[dt.date(2024, 1, 7)]["day_name"] == "Sunday"
    assert row[dt.date(2024, 1, 7)]["month_name"] == "January"


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(5, 2), (-5, 2), (1, 3), (2, 3), (12345, 1000), (-12345, 1000), (1, 0)]
    pairs += [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(200)]
    df = spark.createDataFrame(pairs, "n long, d long").select("n", "d", round_ratio("n", "d", 2, "decimal(20,2)").alias("r"))
    for n, d, r in df.collect():
        if d == 0:
            assert r is None
            continue
        want = (decimal.Decimal(n) / decimal.Decimal(d)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        assert r == want == _exact(n, d), (n, d, r, want)


def test_means_per_row_are_rounded_once(spark):
    rng = random.Random(11)
    cases = [("0.01", 2), ("-0.01", 2), ("0.03", 2), ("10.00", 0), (None, 0), ("9999999999999999999999.99", 1), ("49999999999.99", 10**10)]
    cases += [(str(decimal.Decimal(rng.randint(-10**rng.randint(1, 13), 10**13)) / 100), rng.randint(1, 10**5)) for _ in range(300)]
    rows = spark.createDataFrame(cases, "t string, n long").select(F.col("t").cast("decimal(24,2)"), "n")
    exact = round_ratio(units("t"), F.col("n") * 100, 2, "decimal(24,2)")
    assert rows.where(~exact.eqNullSafe(round_row_mean("t", "n", "decimal(24,2)"))).count() == 0


def _exact(n: int, d: int) -> decimal.Decimal:
    q, rem = divmod(abs(n) * 100 * 2 + d, 2 * d)
    value = decimal.Decimal(q) / 100
    return -value if n < 0 else value


def test_global_rank_matches_brute_force(spark):
    rng = random.Random(3)
    # many ties on the value, one hot value, and nulls
    rows = [(i, rng.choice([None, 5, 5, 5, 7, rng.randint(0, 1000)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long")
    ranked = global_rank(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "rank", value="v",
                         running_col="run", partitions=7)
    got = sorted((r["rank"], r["id"], r["run"]) for r in ranked.collect())
    order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    run, want = 0, []
    for k, (i, v) in enumerate(order, start=1):
        run += v or 0
        want.append((k, i, run))
    assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
    assert [c for _, _, c in got] == [c for _, _, c in want]


def test_customer_rows_match_the_join_rule_for_a_hot_user(spark):
    # one user with many profile, job and card rows, plus ordinary users
    profiles = [("USER1", f"P{i}") for i in range(6)] + [("USER2", None), ("USER02", "Zed"), ("user3", "X")]
    jobs = [("USER1", f"j{i}", f"T{i % 3}", "Mid") for i in range(5)] + [("USER2", "jb", None, None),
                                                                          ("USER4", None, "Eng", "Senior")]
    cards = [("USER1", f"C{i}") for i in range(4)] + [("USER2", "CARD2"), ("USER5", "CARD5")]
    p = spark.createDataFrame(profiles, "user_id string, name string")
    j = spark.createDataFrame(jobs, "user_id string, name string, job_title string, job_level string")
    c = spark.createDataFrame(cards, "user_id string, name string")
    got = {r["customer_id"]: (r["name"], r["job_title"], r["job_level"]) for r in D.customer_rows(p, j, c).collect()}
    want = _join_rule(profiles, jobs, cards)
    assert got == want


def _join_rule(profiles, jobs, cards):
    """The literal rule: full joins, then the first joined row per customer id."""
    import re

    pj = []
    for pu, pn in profiles:
        matches = [x for x in jobs if x[0] == pu]
        pj += [(pu, x[0], pn, x[1], x[2], x[3]) for x in matches] or [(pu, None, pn, None, None, None)]
    for x in jobs:
        if not any(pu == x[0] for pu, _ in profiles):
            pj.append((None, x[0], None, x[1], x[2], x[3]))
    rows = []
    used = set()
    for r in pj:
        key = r[0] or r[1]
        matches = [(i, c) for i, c in enumerate(cards) if c[0] == key]
        for i, _ in matches:
            used.add(i)
        rows += [r + (c[0], c[1]) for _, c in matches] or [r + (None, None)]
    rows += [(None, None, None, None, None, None, c[0], c[1]) for i, c in enumerate(cards) if i not in used]
    best = {}
    for pu, ju, pn, jn, jt, jl, cu, cn in rows:
        raw = pu or ju or cu
        m = re.fullmatch(r"USER([0-9]+)", raw or "")
        if not m:
            continue
        name = pn if pn is not None else (cn if cn is not None else jn)
        rec = ((pu is None, pu or ""), (ju is None, ju or ""), (cu is None, cu or ""), (name is None, name or ""),
               jt or "", jl or "")
        cid = int(m.group(1))
        if cid not in best or rec < best[cid][0]:
            best[cid] = (rec, (name, jt or "", jl or ""))
    return {k: v[1] for k, v in best.items()}


def _dims(spark):
    cust = spark.createDataFrame([(1, "Ann", "", "Mid")], "customer_id int, name string, job_title string, job_level string")
    dims = {"customer": D.with_surrogate_key(D.with_validity(cust, AS_OF), "customer_key")}
    empty = {"product": "product_id int", "merchant": "merchant_id int", "staff": "staff_id int",
             "campaign": "campaign_id int"}
    for entity, ddl in empty.items():
        dims[entity] = D.with_surrogate_key(D.with_validity(spark.createDataFrame([], ddl), AS_OF), f"{entity}_key")
    return dims


def _hand_case_inputs(spark):
    headers = spark.createDataFrame([
        ("A", "USER1", "3days", dt.date(2024, 1, 6)),
        ("B", "USER1", "2024-01-20", dt.date(2024, 1, 8)),
        ("C", "USER1", "3 days", dt.date(2024, 1, 8)),
        ("D", "USER1", "2days", dt.date(2019, 12, 31)),
        ("E", "USER1", None, dt.date(2024, 1, 9)),
        ("F", "USER1", "1days", None),
    ], "order_id string, user_id string, estimated_arrival string, transaction_date date")
    p = decimal.Decimal
    lines = spark.createDataFrame([
        (0, "A", "PRODUCT9", p("10.00"), "2pcs"), (1, "A", "PRODUCT10", p("20.00"), "1 piece"),
        (0, "C", "PRODUCT1", p("8.00"), "some"), (0, "D", "PRODUCT1", p("5.00"), "1.5kg"),
        (0, "E", "PRODUCT1", p("1.00"), "10000"), (1, "E", "PRODUCT1", p("0.00"), "10000"),
        (2, "E", "PRODUCT1", p("0.00"), "10000"), (0, "F", "PRODUCT1", p("1.00"), "1"),
    ], "unnamed_0 int, order_id string, product_id string, price decimal(10,2), quantity string")
    delays = spark.createDataFrame([(0, "B", 1), (0, "C", -1), (0, "D", 0), (0, "E", 4), (0, "F", 0)],
                                   "unnamed_0 int, order_id string, delay_in_days int") \
        .withColumn("loaded_at", F.lit(AS_OF).cast("timestamp_ntz"))
    assignments = spark.createDataFrame([], "unnamed_0 int, order_id string, merchant_id string, staff_id string, "
                                            "loaded_at timestamp_ntz")
    transactions = spark.createDataFrame([], "unnamed_0 int, transaction_date date, campaign_id string, "
                                             "order_id string, estimated_arrival string, availed int, "
                                             "loaded_at timestamp_ntz")
    return headers, lines, assignments, delays, transactions


def test_fact_orders_hand_computed_cases(spark):
    p = decimal.Decimal
    fact = FX.fact_orders(*_hand_case_inputs(spark), _dims(spark), AS_OF, 10**9)
    got = {r["order_id"]: r for r in fact.collect()}
    assert set(got) == {"A", "B", "C", "D", "E"}
    expect = {
        "A": (3, p("15.00"), p("45.00"), 20240109, "Delivered", 24, True),
        "B": (1, p("0.00"), p("0.00"), 20240120, "Delayed", 48, False),
        "C": (1, p("8.00"), p("0.00"), None, "Unknown", 0, False),
        "D": (15, p("5.00"), p("75.00"), 20200102, "Delivered", 24, True),
        "E": (30000, p("0.33"), p("10000.00"), None, "Delayed", 120, False),
    }
    for oid, (q, unit, gross, arrival, status, hours, on_time) in expect.items():
        r = got[oid]
        assert (r["quantity"], r["unit_price"], r["gross_amount"], r["estimated_arrival_key"], r["delivery_status"],
                r["processing_time_hours"], r["on_time_delivery"]) == (q, unit, gross, arrival, status, hours, on_time), oid
        assert r["net_amount"] == r["gross_amount"] and r["discount_amount"] == 0
    assert got["D"]["order_date_key"] is None and got["A"]["order_date_key"] == 20240106
    assert got["A"]["customer_id"] == 1


def test_upsert_changed_ignores_price_only_changes(spark):
    cols = "order_id string, quantity int, unit_price decimal(12,2), order_date_key int, updated_at timestamp_ntz"
    t1 = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([("a", 1, decimal.Decimal("5.00"), 20240101, t1),
                                    ("b", 2, decimal.Decimal("5.00"), 20240101, t1)], cols)
    incoming = spark.createDataFrame([("a", 1, decimal.Decimal("9.00"), 20240105, AS_OF),
                                      ("b", 3, decimal.Decimal("9.00"), 20240105, AS_OF),
                                      ("c", 1, decimal.Decimal("1.00"), 20240105, AS_OF)], cols)
    got = {r["order_id"]: r for r in upsert_changed(stored, incoming, "order_id", ["quantity"], ["order_date_key"],
                                                    "updated_at", AS_OF).collect()}
    assert got["a"]["unit_price"] == decimal.Decimal("5.00") and got["a"]["updated_at"] == t1
    assert got["b"]["quantity"] == 3 and got["b"]["order_date_key"] == 20240101 and got["b"]["updated_at"] == AS_OF
    assert got["c"]["quantity"] == 1


@pytest.mark.parametrize("k", [1, 3])
def test_number_rows_dense(spark, k):
    from shoplake.operators.keys import number_rows
    df = spark.range(0, 1000, numPartitions=k * 3)
    keys = sorted(r[0] for r in number_rows(df, "n").select("n").collect())
    assert keys == list(range(1, 1001))


def test_update_from_overwrites_with_nulls_and_inserts_nothing(spark):
    from shoplake.operators.tables import update_from
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id int, name string, price int")
    source = spark.createDataFrame([(1, None), (3, "z"), (9, "new")], "id int, label string")
    got = sorted(tuple(r) for r in update_from(target, source, "id", {"name": "label"}).collect())
    assert got == [(1, None, 10), (2, "b", 20), (3, "z", 30)]


def test_loader_policies(spark):
    p = decimal.Decimal
    inputs = _hand_case_inputs(spark)

    def load(policy):
        return {r["order_id"]: r for r in FX.fact_orders(*inputs, _dims(spark), AS_OF, 10**9, policy=policy).collect()}

    fast = load(FX.ULTRA_FAST_POLICY)
    # C's only line has no readable quantity, so it is dropped: no lines left
    assert (fast["C"]["quantity"], fast["C"]["unit_price"], fast["C"]["gross_amount"]) == (1, p("0.00"), p("0.00"))
    assert "D" in fast
    opt = load(FX.OPTIMIZED_POLICY)
    assert "D" not in opt  # dated outside the calendar
    assert (opt["B"]["quantity"], opt["B"]["unit_price"], opt["B"]["gross_amount"]) == (None, None, None)
    assert opt["C"]["gross_amount"] == p("8.00")  # no digits: charged the mean price
    base = load(FX.BASE_POLICY)
    assert "D" not in base and base["C"]["gross_amount"] == p("8.00")
