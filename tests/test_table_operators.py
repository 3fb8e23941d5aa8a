"""Join, aggregate, window and column operators on small hand-made tables with
NULL keys, repeated keys, ties and month boundaries."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import columns as C
from marketlens.operators import aggregates as A
from marketlens.operators import joins as J
from marketlens.operators import reshape as R
from marketlens.operators import windows as W


def test_semi_anti_and_left(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (2, "d")], "k int, v string")
    keys = spark.createDataFrame([(2,), (None,), (2,)], "k int")
    assert sorted(r.v for r in J.semi_join(df, keys, "k").collect()) == ["b", "d"]
    # a NULL among the keys does not empty the result, and a NULL key row stays
    assert sorted(r.v for r in J.anti_join(df, keys, "k").collect()) == ["a", "c"]
    dim = spark.createDataFrame([(1, "x")], "k int, name string")
    got = {r.v: r.name for r in J.enrich_left(df, dim, "k").collect()}
    assert got == {"a": "x", "b": None, "c": None, "d": None}
    fact = spark.createDataFrame([(1, 10, 5)], "k int, p int, q int")
    pdim = spark.createDataFrame([(10, "pen")], "p int, product string")
    r = J.star_join(fact, [(dim, "k"), (pdim, ["p"])]).first()
    assert (r.name, r.product) == ("x", "pen")


def test_decode_and_time_bucket(spark):
    lk = spark.createDataFrame([("rail", 1, "swift"), ("rail", 1, "swift"), ("bank", 1, "acme")],
                               "lookup_type string, lookup_enum int, lookup_name string")
    df = spark.createDataFrame([(1, 1), (2, None)], "rail int, bank int")
    got = sorted(J.decode_lookups(df, lk, [("rail", "rail", "rail_name"), ("bank", "bank", "bank_name")])
                 .select("rail", "rail_name", "bank_name").collect())
    assert [tuple(r) for r in got] == [(1, "swift", "acme"), (2, None, None)]
    ts = dt.datetime
    pay = spark.createDataFrame([("EUR", ts(2024, 1, 1, 10, 7, 30)), ("EUR", ts(2024, 1, 1, 10, 7, 29)),
                                 ("USD", ts(2024, 1, 1, 10, 0))], "cur string, at timestamp")
    rates = spark.createDataFrame([("EUR", ts(2024, 1, 1, 10, 15), 2.0), ("EUR", ts(2024, 1, 1, 10, 0), 1.0)],
                                  "cur string, rate_at timestamp, rate double")
    got = {(r.cur, r.at): r.rate for r in J.join_time_bucket(pay, rates, "cur", "at", "rate_at").collect()}
    # halves round up to the next quarter hour; a currency without rates reads NULL
    assert got == {("EUR", ts(2024, 1, 1, 10, 7, 30)): 2.0, ("EUR", ts(2024, 1, 1, 10, 7, 29)): 1.0,
                   ("USD", ts(2024, 1, 1, 10, 0)): None}


def test_previous_day_crosses_month(spark):
    d = dt.date
    s = spark.createDataFrame([("a", d(2024, 1, 31), 5.0), ("a", d(2024, 2, 1), 6.0), ("a", d(2024, 2, 3), 7.0),
                               ("b", d(2024, 2, 1), 1.0)], "k string, day date, v double")
    got = {(r.k, r.day): (r.previous_value, r.rose) for r in J.join_previous_day(s, "k", "day", "v").collect()}
    assert got[("a", d(2024, 2, 1))] == (5.0, True)
    assert got[("a", d(2024, 2, 3))] == (None, None)
    assert {r.k: r.days_higher for r in J.days_higher_than_previous(s, "k", "day", "v").collect()} == {"a": 1, "b": 0}


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1, "x", 3.0), ("a", 2, "y", None), ("a", 3, "x", 1.0), (None, 1, "z", 2.0)],
                               "k string, t int, m string, v double")
    g = {r.k: r for r in A.group_aggregate(df, ["k"], {"s": ("sum", "v"), "f": ("first", "m"), "n": ("count", "v")},
                                             order_by="t").collect()}
    assert (g["a"].s, g["a"].f, g["a"].n) == (4.0, "x", 2) and g[None].s == 2.0
    cd = {r.k: r.m_distinct for r in A.count_distinct_by(df, ["k"], ["m"]).collect()}
    assert cd == {"a": 2, None: 1}
    ca = {r.k: (r.xs, r.xv) for r in A.conditional_aggregate(
        df, ["k"], {"xs": (F.col("m") == "x", "count", None), "xv": (F.col("m") == "x", "mean", "v")}).collect()}
    assert ca["a"] == (2, 2.0)
    ids = {r.k: (r.members, r.m_list) for r in A.collect_ids(df, ["k"], "m").collect()}
    assert ids["a"] == (3, "x, y")
    q = {r.k: (r.q0, r.q50, r.q100) for r in A.group_quantiles(df, ["k"], "v").collect()}
    assert q["a"] == (1.0, 2.0, 3.0)
    qa = {r.k: r.q50 for r in A.group_quantiles(df, ["k"], "v", exact=False).collect()}
    assert qa["a"] in (1.0, 3.0)


def test_resample_fills_empty_periods(spark):
    d = dt.date
    df = spark.createDataFrame([("a", d(2024, 1, 30), 2), ("a", d(2024, 2, 2), 1), ("a", d(2024, 2, 2), 1),
                                (None, d(2024, 3, 1), 4)], "k string, day date, units int")
    got = {(r.k, r.period): r.units for r in A.resample(df, ["k"], "day", "day", {"units": F.sum("units")},
                                                        fill={"units": 0}).collect()}
    assert got == {("a", d(2024, 1, 30)): 2, ("a", d(2024, 1, 31)): 0, ("a", d(2024, 2, 1)): 0,
                   ("a", d(2024, 2, 2)): 2, (None, d(2024, 3, 1)): 4}
    months = A.resample(df, ["k"], "day", "month", {"units": F.sum("units")}).where(F.col("k") == "a").collect()
    assert sorted((r.period, r.units) for r in months) == [(d(2024, 1, 1), 2), (d(2024, 2, 1), 2)]


def test_windows(spark):
    d = dt.date
    df = spark.createDataFrame([("a", d(2024, 1, 1), 5), ("a", d(2024, 1, 1), 3), ("a", d(2024, 1, 4), 2),
                                (None, d(2024, 1, 2), 7)], "k string, day date, v int")
    n = W.number_events(df, "k", ["day", "v"]).where(F.col("k") == "a").orderBy("event_number").collect()
    assert [r.v for r in n] == [3, 5, 2]
    rk = sorted(r.event_rank for r in W.rank_events(df, "k", "day").where(F.col("k") == "a").collect())
    assert rk == [1, 1, 3]
    gaps = sorted((r.v, r.days_since_previous) for r in W.gap_since_previous(df, "k", "day").collect()
                  if r.k == "a")
    assert gaps[0] == (2, 3)
    f = {r.v: r.first_v for r in W.first_in_group(df, "k", ["day", "v"], "v").collect()}
    assert f == {5: 3, 3: 3, 2: 3, 7: 7}
    rng = {r.v: r.running_v for r in W.running_total(df, "k", "day", "v").collect()}
    assert rng[5] == 8 and rng[3] == 8 and rng[2] == 10 and rng[7] == 7
    ps = {r.v: (r.group_total_v, r.group_distinct_day) for r in W.partition_stats(df, "k", ["v"], ["day"]).collect()}
    assert ps[5] == (10, 2) and ps[7] == (7, 1)


def test_reshape_helpers(spark):
    df = spark.createDataFrame([(1, [(1, 2.0), (2, 3.0)], 9), (2, [], 9), (3, None, 9)],
                               "id int, items array<struct<line:int, price:double>>, x int")
    assert sorted((r.id, r.line) for r in R.explode_items(df, "items", ["id"]).collect()) == [(1, 1), (1, 2)]
    dup = spark.createDataFrame([(1, "a", 2), (1, "a", 2), (1, "b", 3)], "k int, v string, t int")
    assert R.dedupe(dup).count() == 2
    assert [r.v for r in R.dedupe(dup, ["k"], [F.col("t")]).collect()] == ["b"]
    u = R.union_sources([dup.select("k"), dup.select("k", "v").limit(1)], tags=["p", "q"])
    assert u.count() == 4 and set(u.columns) == {"k", "v", "source"}


def test_column_operators(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2024, 3, 31), None), (d(2024, 4, 1), d(2024, 6, 15)), (None, None)],
                               "day date, end_day date")
    cal = {r.day: r for r in C.calendar_features(df, "day").collect()}
    r = cal[d(2024, 3, 31)]
    assert (r.weekday, r.is_weekend, r.is_quarter_end, r.is_month_end, r.season) == (6, True, True, True, "autumn")
    fy = {r.day: r.fiscal_year for r in C.fiscal_period(df, "day").collect()}
    assert fy[d(2024, 3, 31)] == 2024 and fy[d(2024, 4, 1)] == 2025 and fy[None] is None
    off = {r.day: (r.days, r.months, r.latest_friday) for r in
           C.date_offsets(df, "day", "end_day", "2024-07-07").collect()}
    assert off[d(2024, 3, 31)] == (98, 4, d(2024, 7, 5)) and off[d(2024, 4, 1)] == (75, 2, d(2024, 7, 5))
    # made-up scraped text for the test
    txt = spark.createDataFrame([("R 1,234.50", "Three", "500 mg", "1 year and 6 months", "https://x.test/shop/item")],
                                "price string, stars string, dose string, tenure string, url string")
    q = C.parse_quantities(txt, {"p": ("amount", "price"), "cur": ("currency", "price"), "s": ("rating", "stars"),
                                 "mg": ("dose", "dose"), "m": ("months", "tenure")}).first()
    assert (q.p, q.cur, q.s, q.mg, q.m) == (1234.5, "R", 3, 500.0, 18.0)
    st = C.standardize_strings(txt, {"host_after": ("after", "url", "://"), "seg": ("segment", "url", 4),
                                     "pre": ("prefix", "price", 1)}).first()
    assert (st.host_after, st.seg, st.pre) == ("x.test/shop/item", "shop", "R")
    rat = spark.createDataFrame([(5, 100), (1, 0), (None, 3)], "clicks int, views int")
    assert [r.ctr for r in C.ratio_metrics(rat, {"ctr": ("clicks", "views", 100)}).collect()] == [5.0, None, None]
    fn = spark.createDataFrame([(None, 3, 1), (None, None, None)], "a int, b int, c int")
    assert [r.first_value for r in C.first_non_null(fn, ["a", "b", "c"]).collect()] == [3, None]
    assert [r.first_value for r in C.first_non_null(fn, ["a", "b", "c"], "earliest").collect()] == [1, None]


def test_json_features_and_profiles(spark):
    # made-up credit reports for the test; the second is broken JSON
    good = ('{"accounts": [{"status": "Open", "overdue": 10, "credit_limit": 100, "balance": 50},'
            '{"status": "closed", "overdue": 99, "credit_limit": 10, "balance": 0}],'
            '"enquiries": [{"date": "2024-01-01"}, {"date": "2024-02-01"}]}')
    df = spark.createDataFrame([(1, good), (2, "{broken"), (3, None)], "id int, report string")
    got = {r.id: r for r in C.json_features(df, "report", "2024-02-11").collect()}
    g = got[1]
    assert (g.open_accounts, g.closed_accounts, g.open_overdue, g.open_limit, g.debt_to_limit,
            g.days_since_enquiry, g.parse_error) == (1, 1, 10, 100, 0.5, 10, False)
    assert got[2].parse_error and got[2].open_accounts is None
    assert not got[3].parse_error
    prof = spark.createDataFrame([(1, [("analyst", "acme", "2023-01-10", None), ("clerk", None, "2020-05-01", "2022-12-01")])],
                                 "id int, jobs array<struct<title:string, company:string, start:string, end:string>>")
    out = C.flatten_profiles(prof, {"jobs_text": ("jobs", "%s at %s (%s months)", ["title", "company", "months"])},
                             as_of="2024-01-15", span=("start", "end")).first()
    assert out.jobs_text == "analyst at acme (12 months); clerk at  (31 months)"


def test_geo_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (-33.9, 18.4, -26.2, 28.0)], "la double, lo double, lb double, ob double")
    got = C.geo_distance(df, ("la", "lo"), ("lb", "ob")).collect()
    assert abs(got[0].distance_km - 111.195) < 0.01 and abs(got[0].bearing_deg - 90.0) < 1e-9
    assert 1250 < got[1].distance_km < 1300 and 0 <= got[1].bearing_deg < 360
