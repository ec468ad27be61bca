"""Models over the play history: song recommendations and upgrade propensity.

Both use Spark ML estimators, which train by distributed iterations over
partitioned data; features are built with ordinary aggregations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.keys import with_dense_id
from encore.operators.best_songs import best_unplayed
from encore.operators.staging import PLAY_PAGE
from encore.operators.topk import top_k
from encore.plans import star as star_plans
from encore.session import ensure_checkpoint_dir

DAY_MS = 86_400_000


# -- recommend_songs -------------------------------------------------------------

def play_counts(songplays: DataFrame) -> DataFrame:
    """Implicit feedback: plays per (user, catalog song) from songplays rows with both ids."""
    known = songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    return known.groupBy("user_id", "song_id").agg(F.count(F.lit(1)).alias("plays"))


def recommend_unplayed(counts: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10,
                       reg: float = 0.1, alpha: float = 10.0, seed: int = 7) -> DataFrame:
    """Top ``k`` songs per user by ALS score among songs the user has not played.

    Songs are numbered for the model, which is trained on all plays; the search is exact (see
    :mod:`encore.operators.best_songs`).
    """
    ensure_checkpoint_dir(counts.sparkSession)
    songs = with_dense_id(counts.select("song_id").distinct(), ["song_id"], "item", "int")
    ratings = counts.join(songs, "song_id").select(
        F.col("user_id").alias("user"), "item", F.col("plays").cast("float").alias("rating"))
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True,
                rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed,
                coldStartStrategy="drop", checkpointInterval=5).fit(ratings)
    top = best_unplayed(model.userFactors, model.itemFactors, ratings.select("user", "item"), k)
    return top.join(songs, "item").select(
        F.col("user").alias("user_id"), F.col("rank").cast("int").alias("rank"), "song_id",
        F.col("score").cast("double").alias("score"))


def recommend_popular(users: DataFrame, counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with the most listeners, for ``users`` who played no catalog song."""
    popular = counts.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners"))
    top = [row.song_id for row in top_k(popular, k, "listeners", ["song_id"]).collect()]
    songs = F.array(*map(F.lit, top)).cast("array<string>")
    return (users.join(counts, "user_id", "left_anti").select("user_id", F.posexplode(songs))
            .select("user_id", (F.col("pos") + 1).alias("rank"), F.col("col").alias("song_id"),
                    F.lit(None).cast("double").alias("score")))


def recommend_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten unplayed catalog songs per user, from implicit-feedback ALS on all plays.

    Returns ``user_id, rank, song_id, title, score``; the title is taken from
    the songs dimension (one row per distinct title of the song id).  Users whose plays match no
    catalog song get the most popular songs, with a null score.
    """
    ensure_checkpoint_dir(spark)
    counts = play_counts(star_plans.songplay_rows(spark, data_dir)).checkpoint()
    users = star_plans.plays(spark, data_dir).select(F.col("userId").alias("user_id")).where(
        "user_id IS NOT NULL").distinct()
    recs = recommend_unplayed(counts, k).unionByName(recommend_popular(users, counts, k))
    titles = star_plans.build_songs(spark, data_dir).groupBy("song_id").agg(
        F.min("title").alias("title"))
    return recs.join(titles, "song_id").select("user_id", "rank", "song_id", "title", "score")


# -- predict_upgrade -------------------------------------------------------------

# Pages whose counts describe a user's engagement and friction.
FEATURE_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend",
                 "Roll Advert", "Upgrade", "Downgrade", "Error", "Help", "Settings", "Home",
                 "Logout", "About")
HORIZON_DAYS = 14


def _slug(page: str) -> str:
    return "n_" + page.lower().replace(" ", "_")


def daily_activity(events: DataFrame) -> DataFrame:
    """One row per (user, UTC day): page counts, plays, seconds, span and last level.

    Snapshots are built from this table, so the log is scanned and shuffled
    once however many snapshots a model uses.
    """
    page = F.col("page")
    return events.groupBy("userId", F.floor(F.col("ts") / F.lit(DAY_MS)).alias("day")).agg(
        *[F.count_if(page == F.lit(p)).alias(_slug(p)) for p in FEATURE_PAGES],
        F.count_if(page == "Submit Upgrade").alias("submits"),
        F.countDistinct("sessionId").alias("sessions"),
        F.coalesce(F.sum(F.when(page == PLAY_PAGE, F.col("length"))), F.lit(0.0)).alias("seconds"),
        F.min("registration").alias("registration"),
        F.max("ts").alias("last_ts"),
        F.min("ts").alias("first_ts"),
        F.max_by("level", F.struct("ts", "level")).alias("last_level"),
        F.count(F.lit(1)).alias("events"),
    )


def user_features(daily: DataFrame, cutoff_day: int) -> DataFrame:
    """Per-user features from the days before ``cutoff_day``; users free at the cutoff only.

    ``sessions`` adds per-day session counts, so a session crossing midnight
    counts on both days.
    """
    past = daily.where(F.col("day") < F.lit(cutoff_day))
    cutoff_ms = cutoff_day * DAY_MS
    agg = past.groupBy("userId").agg(
        *[F.sum(_slug(p)).alias(_slug(p)) for p in FEATURE_PAGES],
        F.sum("sessions").alias("sessions"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("seconds").alias("seconds"),
        F.min("registration").alias("registration"),
        F.max("last_ts").alias("last_ts"),
        F.min("first_ts").alias("first_ts"),
        F.max_by("last_level", F.struct("last_ts", "last_level")).alias("last_level"),
        F.sum("events").alias("events"),
    )
    return agg.where(F.col("last_level") == "free").select(
        "userId", *[_slug(p) for p in FEATURE_PAGES], "sessions", "active_days", "seconds",
        "events",
        ((F.lit(cutoff_ms) - F.coalesce(F.col("registration"), F.col("first_ts").cast("double")))
         / F.lit(DAY_MS)).alias("tenure_days"),
        ((F.lit(cutoff_ms) - F.col("last_ts")) / F.lit(DAY_MS)).alias("idle_days"),
        F.lit(cutoff_day).alias("cutoff"))


def upgrade_labels(daily: DataFrame, cutoff_day: int, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """1 for users who submit an upgrade within the horizon after the cutoff day."""
    window = daily.where((F.col("day") >= F.lit(cutoff_day))
                         & (F.col("day") < F.lit(cutoff_day + horizon_days))
                         & (F.col("submits") > 0))
    return window.select("userId").distinct().withColumn("label", F.lit(1.0))


def snapshots(daily: DataFrame, cutoff_days: list[int]) -> DataFrame:
    frames = []
    for c in cutoff_days:
        labelled = user_features(daily, c).join(upgrade_labels(daily, c), "userId", "left") \
            .fillna({"label": 0.0})
        frames.append(labelled)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


FEATURE_COLUMNS = [_slug(p) for p in FEATURE_PAGES] + [
    "sessions", "active_days", "seconds", "events", "tenure_days", "idle_days"]


def _weekly_cutoffs(first_day: int, last_day: int, horizon_days: int) -> list[int]:
    """Cutoff days every 7 days, after two weeks of history, leaving a full horizon."""
    return list(range(first_day + 14, last_day - horizon_days + 1, 7))


def fit_upgrade_model(events: DataFrame, horizon_days: int = HORIZON_DAYS):
    """Train on weekly snapshots; the last labelled snapshot is held out for the AUC.

    Training snapshots end at least ``horizon_days`` earlier, so no upgrade counts both as a
    training label and as a test label.

    Returns ``(model, auc)``; ``auc`` is None when the held-out snapshot has a
    single class.
    """
    daily = daily_activity(events).checkpoint(eager=True)
    bounds = daily.agg(F.min("day"), F.max("day")).first()
    cutoffs = _weekly_cutoffs(int(bounds[0]), int(bounds[1]), horizon_days)
    last_train = cutoffs[-1] - horizon_days if cutoffs else 0
    if not cutoffs or cutoffs[0] > last_train:
        raise ValueError("the log spans too little time for a held-out snapshot")
    data = snapshots(daily, cutoffs).fillna(0.0)
    data = data.checkpoint(eager=True)
    train = data.where(F.col("cutoff") <= F.lit(last_train))
    test = data.where(F.col("cutoff") == F.lit(cutoffs[-1]))
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1.0, F.lit((1 - positives) / max(positives, 1e-6))) \
        .otherwise(F.lit(1.0))
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train.withColumn("weight", weight))
    classes = test.select("label").distinct().count()
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    return model, auc


def score_free_users(events: DataFrame, model, as_of_day: int) -> DataFrame:
    """Upgrade probability of every user who is free at the end of ``as_of_day``."""
    feats = user_features(daily_activity(events), as_of_day + 1).fillna(0.0)
    return model.transform(feats).select(
        F.col("userId").alias("user_id"),
        vector_to_array("probability")[1].alias("upgrade_score"))


def predict_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score currently free users by their chance to submit an upgrade in 14 days.

    Returns ``user_id, upgrade_score, rank`` (1 = most likely).  The rank is a
    dense id over (score descending, user id), assigned without a global
    single-task window.
    """
    ensure_checkpoint_dir(spark)
    events = star_plans.staged_events(spark, data_dir).where(
        F.col("userId").isNotNull() & F.col("ts").isNotNull())
    model, _ = fit_upgrade_model(events)
    last_day = events.agg(F.max(F.floor(F.col("ts") / F.lit(DAY_MS)))).first()[0]
    scores = score_free_users(events, model, int(last_day)).withColumn(
        "neg_score", -F.col("upgrade_score"))
    ranked = with_dense_id(scores, ["neg_score", "user_id"], "rank", "int", start=1)
    return ranked.select("user_id", "upgrade_score", "rank")
