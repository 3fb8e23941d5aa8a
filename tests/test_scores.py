"""Repricing, subscription segments, NPS, feature power and football tables,
against plain Python on the sample tables and small made-up rows."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.plans import customers, matches, retail


def test_reprice_current_policy_equals_profitability(spark, sf_small):
    cur = {r.order_id: r.profit for r in retail.reprice_orders(spark, sf_small).where(F.col("policy") == "current").collect()}
    ref = {r.order_id: r.profit for r in retail.order_profitability(spark, sf_small).collect()}
    assert set(cur) == set(ref) and all(abs(cur[k] - ref[k]) < 1e-6 for k in ref)
    n = retail.reprice_orders(spark, sf_small).groupBy("order_id").count().where("count != 2").count()
    assert n == 0


def test_subscription_segments(spark):
    rows = [(i, float(i), float(100 - i)) for i in range(1, 9)] + [(9, None, 5.0)]
    df = spark.createDataFrame(rows, "customer_id int, tenure_months double, monthly_billing double")
    got = {r.customer_id: (r.length_score, r.billing_score, r.segment)
           for r in customers.subscription_segments(df).collect()}
    assert got[8][:2] == (4, 1) and got[8][2] == "loyal low value"
    assert got[1][:2] == (1, 4) and got[1][2] == "new high value"
    assert got[9][2] is None


def test_standings_and_fixture_chances(spark):
    # made-up results for the test; match 3 was loaded twice
    rows = [(1, "A", "B", True, 2, 0, 1.5, 0.4), (2, "B", "C", True, 1, 1, 1.0, 1.2), (3, "C", "A", True, 0, 3, 0.3, 2.1),
            (3, "C", "A", True, 0, 3, 0.3, 2.1), (4, "A", "C", True, 1, 1, 1.1, 0.9), (5, "D", "A", True, None, 1, None, None),
            (6, "B", "C", False, None, None, None, None), (7, "A", "Z", False, None, None, None, None)]
    m = spark.createDataFrame(rows, "match_id long, home_team string, away_team string, is_played boolean, home_goals int, "
                                    "away_goals int, home_xg double, away_xg double").withColumn("league", F.lit("L"))
    t = {r.team: (r.games, r.points, r.goal_diff, r.xg_diff, r.position) for r in matches.standings(m).collect()}
    assert t == {"A": (3, 7, 5, 3.1, 1), "B": (2, 1, -2, -1.3, 3), "C": (3, 2, -3, -1.8, 2)}
    (r,) = matches.fixture_chances(m).collect()  # Z never played
    attack = {"A": (1.5 + 2.1 + 1.1) / 3, "B": (0.4 + 1.0) / 2, "C": (1.2 + 0.3 + 0.9) / 3}
    defence = {"B": (1.5 + 1.2) / 2, "C": (1.0 + 2.1 + 1.1) / 3}
    mean = sum(attack.values()) / 3
    lh = attack["B"] * defence["C"] / mean * 2 * 1 / 2  # B at home: 1 of 2 goals
    la = attack["C"] * defence["B"] / mean * 2 * 2 / 4  # C away: 2 of 4 goals

    def pmf(lam, k):
        return math.exp(-lam) * lam ** k / math.factorial(k)

    win = sum(pmf(lh, i) * pmf(la, j) for i in range(40) for j in range(i))
    draw = sum(pmf(lh, i) * pmf(la, i) for i in range(40))
    assert r.match_id == 6 and abs(r.home_rate - lh) < 1e-12 and abs(r.away_rate - la) < 1e-12
    assert abs(r.home_win - win) < 1e-12 and abs(r.draw - draw) < 1e-12 and abs(r.home_win + r.draw + r.away_win - 1) < 1e-12
    assert abs(r.home_clean_sheet - math.exp(-la)) < 1e-12 and abs(r.away_clean_sheet - math.exp(-lh)) < 1e-12
    assert abs(r.over_2_5 - (1 - sum(pmf(lh + la, k) for k in range(3)))) < 1e-12


def test_outcome_has_no_upper_limit(spark):
    o = spark.range(1).select(matches.outcome(F.lit(60.0), F.lit(40.0)).alias("o")).first().o
    assert abs(o.home + o.draw + o.away - 1) < 1e-12 and o.home > 0.97
