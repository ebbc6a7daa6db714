"""Match outcome model: win / draw / loss probabilities from pre-match form.

Every feature of a club match uses only the club's (and its opponent's)
played matches dated before it:

* venue (home or away),
* points per match and goal difference per match over the last 5 and the
  last 20 played matches,
* points per match so far this season, and over the year before the match,
* the same figures for the opponent, taken from the opponent's own rows.

Features are built with windows per club (a club's history grows with seasons,
not with the size of the feed) and one self-join on (club, date). A
multinomial logistic regression (Spark ML) is trained on seasons before the
cut-off and scores the later ones. Missing features (a club's first matches,
an opponent whose own rows are absent) are filled with the training mean and
flagged.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmart.functions.results import goal_diff, played, points
from matchmart.plans.star import current_feed
from matchmart.schemas import MATCH_FEED
from matchmart.session import reuse

CUTOFF_SEASON = "2021/22"
LABELS = {"W": 0.0, "D": 1.0, "L": 2.0}


def _form(current_matches: DataFrame) -> DataFrame:
    """Per club match: the club's form before it (played matches only)."""
    games = current_matches.filter(played()).select(
        "Club", "Season", "MatchDate", points().alias("pts"), goal_diff().alias("gd"))
    by_date = Window.partitionBy("Club").orderBy("MatchDate")
    feats = {}
    for n in (5, 20):
        w = by_date.rowsBetween(-n, -1)
        feats[f"ppm{n}"] = F.avg("pts").over(w)
        feats[f"gd{n}"] = F.avg("gd").over(w)
    season_so_far = (Window.partitionBy("Club", "Season").orderBy("MatchDate")
                     .rowsBetween(Window.unboundedPreceding, -1))
    feats["ppm_season"] = F.avg("pts").over(season_so_far)
    year_before = Window.partitionBy("Club").orderBy(F.unix_date("MatchDate")).rangeBetween(-365, -1)
    feats["ppm_year"] = F.avg("pts").over(year_before)
    return games.withColumns(feats).drop("pts", "gd", "Season")


FORM_COLS = ["ppm5", "gd5", "ppm20", "gd20", "ppm_season", "ppm_year"]


def match_features(current_matches: DataFrame) -> DataFrame:
    """Played current rows with label, venue and both sides' form."""
    form = _form(current_matches)
    rows = (current_matches.filter(played())
            .select("Club", "Opponent", "Season", "MatchDate", "HoAw",
                    F.when(F.col("TeamScore") > F.col("OpponentScore"), "W")
                    .when(F.col("TeamScore") == F.col("OpponentScore"), "D")
                    .otherwise("L").alias("result")))
    own = rows.join(form, ["Club", "MatchDate"], "left")
    opp = form.select(F.col("Club").alias("Opponent"), "MatchDate",
                      *[F.col(c).alias(f"opp_{c}") for c in FORM_COLS])
    both = own.join(opp, ["Opponent", "MatchDate"], "left")
    home = (F.lower(F.trim("HoAw")) == "home").cast("double")
    return both.withColumn("home", F.coalesce(home, F.lit(0.5)))


def _feature_names() -> list[str]:
    return ["home", *FORM_COLS, *[f"opp_{c}" for c in FORM_COLS]]


def match_outcome_model(current_matches: DataFrame, cutoff: str = CUTOFF_SEASON) -> DataFrame:
    """Probabilities of win, draw and loss for played rows from ``cutoff`` on."""
    feats = reuse(match_features(current_matches))
    names = _feature_names()
    train = feats.filter(F.col("Season") < cutoff)
    means = train.agg(*[F.avg(c).alias(c) for c in names]).first().asDict()
    filled = feats.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(float(means[c] or 0.0))) for c in names},
        **{f"{c}_missing": F.col(c).isNull().cast("double") for c in names},
    }).withColumn("label", F.when(F.col("result") == "W", LABELS["W"])
                  .when(F.col("result") == "D", LABELS["D"]).otherwise(LABELS["L"]))
    inputs = names + [f"{c}_missing" for c in names]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=100),
    ])
    model = pipeline.fit(filled.filter(F.col("Season") < cutoff))
    scored = model.transform(filled.filter(F.col("Season") >= cutoff))
    p = vector_to_array("probability")
    return scored.select("Club", "MatchDate", p[0].alias("p_win"), p[1].alias("p_draw"),
                         p[2].alias("p_loss"))


def match_outcome_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return match_outcome_model(current_feed(spark, folder, MATCH_FEED))
