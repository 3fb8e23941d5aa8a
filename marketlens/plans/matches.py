"""Football league tables and match outcome chances from a table of matches.

Team figures are grouped aggregates.  Outcome chances are exact Poisson sums computed
per fixture with array expressions, carried on until nothing is left to add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import Tables


def team_rows(matches: DataFrame) -> DataFrame:
    """Each played match with a result, once, from both sides: goals and expected goals for and against."""
    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team").alias("team"), F.lit(own).alias("venue"), F.col(f"{own}_goals").alias("scored"),
                        F.col(f"{other}_goals").alias("conceded"), F.col(f"{own}_xg").alias("xg_for"),
                        F.col(f"{other}_xg").alias("xg_against"))

    played = matches.where("is_played and home_goals is not null and away_goals is not null").dropDuplicates(["match_id"])
    return played.select("league", F.inline(F.array(side("home", "away"), side("away", "home"))))


def standings(matches: DataFrame) -> DataFrame:
    """Per league and team: results, points (3 a win, 1 a draw), goals and the position by points, goal difference, goals."""
    won, drawn = F.count_if(F.col("scored") > F.col("conceded")), F.count_if(F.col("scored") == F.col("conceded"))
    per = team_rows(matches).groupBy("league", "team").agg(
        F.count(F.lit(1)).alias("games"), won.alias("wins"), drawn.alias("draws"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("losses"), (3 * won + drawn).alias("points"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"),
        F.sum(F.col("scored") - F.col("conceded")).cast("long").alias("goal_diff"),
        F.round(F.sum(F.col("xg_for") - F.col("xg_against")), 3).alias("xg_diff"))
    order = Window.partitionBy("league").orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"))
    return per.select("league", "team", F.rank().over(order).alias("position"), *per.columns[2:])


def league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League standings of the played matches."""
    return standings(Tables(spark, tables_dir).matches)


def _ratio(a: Column, b: Column) -> Column:
    """a / b, where nothing over nothing is 0."""
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def outcome(home: Column, away: Column) -> Column:
    """Chances ``(home, draw, away)`` when the goals are independent Poisson numbers with these means.

    The sum runs over goals k; it ends more than ten deviations above the larger mean, where the
    rest is below the precision of a double.
    """
    largest = F.greatest(home, away)
    zero = F.lit(0.0)
    start = F.struct(F.exp(-home).alias("h"), F.exp(-away).alias("a"), zero.alias("h_below"), zero.alias("a_below"),
                     zero.alias("home"), zero.alias("draw"), zero.alias("away"))

    def add(s: Column, k: Column) -> Column:
        return F.struct((s["h"] * home / (k + 1)).alias("h"), (s["a"] * away / (k + 1)).alias("a"),
                        (s["h_below"] + s["h"]).alias("h_below"), (s["a_below"] + s["a"]).alias("a_below"),
                        (s["home"] + s["h"] * s["a_below"]).alias("home"), (s["draw"] + s["h"] * s["a"]).alias("draw"),
                        (s["away"] + s["a"] * s["h_below"]).alias("away"))

    return F.aggregate(F.sequence(F.lit(0), F.ceil(largest + 10 * F.sqrt(largest) + 30).cast("int")), start, add)


def fixture_chances(matches: DataFrame) -> DataFrame:
    """Chances of the matches still to play, for teams that have played at home and away in their league.

    Goals to expect = attack (mean expected goals for) x the opponent's defence (mean against) / mean
    attack of the league x venue factor (twice the team's share of the goals in its matches there).
    """
    def factor(venue: str) -> Column:
        there = F.col("venue") == venue
        return 2 * _ratio(F.sum(F.when(there, F.col("scored"))), F.sum(F.when(there, F.col("scored") + F.col("conceded"))))

    teams = team_rows(matches).where("xg_for is not null and xg_against is not null").groupBy("league", "team").agg(
        F.avg("xg_for").alias("attack"), F.avg("xg_against").alias("defence"), factor("home").alias("home_factor"),
        factor("away").alias("away_factor"), (F.count_distinct("venue") == 2).alias("both_venues"))
    leagues = teams.groupBy("league").agg(F.avg("attack").alias("mean_attack"))
    ready = teams.where("both_venues")
    home = ready.select("league", F.col("team").alias("home_team"), F.col("attack").alias("h_attack"),
                        F.col("defence").alias("h_defence"), "home_factor")
    away = ready.select("league", F.col("team").alias("away_team"), F.col("attack").alias("a_attack"),
                        F.col("defence").alias("a_defence"), "away_factor")
    fixtures = matches.where("not is_played").dropDuplicates(["match_id"]).select("match_id", "league", "home_team", "away_team")
    f = fixtures.join(home, ["league", "home_team"]).join(away, ["league", "away_team"]).join(leagues, "league").select(
        "match_id", (_ratio(F.col("h_attack") * F.col("a_defence"), F.col("mean_attack")) * F.col("home_factor")).alias("home_rate"),
        (_ratio(F.col("a_attack") * F.col("h_defence"), F.col("mean_attack")) * F.col("away_factor")).alias("away_rate"))
    both = F.col("home_rate") + F.col("away_rate")
    return f.withColumn("o", outcome(F.col("home_rate"), F.col("away_rate"))).select(
        "match_id", "home_rate", "away_rate", F.col("o.home").alias("home_win"), "o.draw", F.col("o.away").alias("away_win"),
        F.exp(-F.col("away_rate")).alias("home_clean_sheet"), F.exp(-F.col("home_rate")).alias("away_clean_sheet"),
        (1 - F.exp(-both) * (1 + both + both * both / 2)).alias("over_2_5"))


def match_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of win, draw, clean sheet and over 2.5 goals for every coming fixture."""
    return fixture_chances(Tables(spark, tables_dir).matches)
