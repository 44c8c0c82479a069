"""Movie ratings: current ratings, matrix sparsity, item similarity and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import baskets, factors
from quarry.operators import recommend as rec
from quarry.operators.joins import join_stats
from quarry.operators.ranking import global_row_number
from quarry.session import checkpointed, input_signature, materialize, save_json, state_path, upserted
from quarry.sources.tables import read_files, read_table, table_path

USER_PARTS = 64


def latest(spark: SparkSession, base: str) -> DataFrame:
    """The current-ratings table, after the log files that it does not hold yet are merged in."""

    def merge(current: DataFrame | None, newer: DataFrame) -> DataFrame:
        return rec.latest_ratings(newer) if current is None else rec.upsert_ratings(current, newer)

    by_user = F.pmod(F.hash("user_id"), F.lit(USER_PARTS))
    return upserted(spark, "current_ratings", table_path(base, "ratings"), lambda new: read_files(spark, "ratings", new), merge, by_user)


def sparsity(spark: SparkSession, base: str) -> DataFrame:
    return rec.sparsity(latest(spark, base))


def similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine similarity of every movie pair with a common rater, written once."""
    sig = input_signature(table_path(base, "ratings"))
    sim = materialize(spark, "movie_similarity", sig, lambda: rec.item_similarity(latest(spark, base)))
    return sim.select(F.col("item_a").alias("movie_a"), F.col("item_b").alias("movie_b"), "similarity", "n_common")


def recommendations(spark: SparkSession, base: str, top_n: int = 7) -> DataFrame:
    """Seven recommended movies per user who liked at least one, with titles."""
    current = latest(spark, base)
    sim = similarity(spark, base).select(F.col("movie_a").alias("item_a"), F.col("movie_b").alias("item_b"), "similarity")
    top = rec.recommend(current, sim, top_n)
    movies = read_table(spark, base, "movies").select("movie_id", "title")
    return join_stats(top, movies, ["movie_id"], "left").select("user_id", "rank", "movie_id", "title", "score")


def association_rules(spark: SparkSession, base: str) -> DataFrame:
    """Sets of movies that at least ten users and 2% of those who like any movie like together, as rules."""
    likes = latest(spark, base).where("rating >= 4")
    return baskets.association_rules(likes, "user_id", "movie_id", 10, 0.02).withColumnRenamed("n", "n_users")


def hidden_movie_ranks(spark: SparkSession, base: str, top_n: int = 7) -> DataFrame:
    """Each evaluated user's hidden movie and its rank by both methods (null if not recommended).

    Of every user with two liked movies or more, the one liked last is hidden.
    """

    def build() -> DataFrame:
        current = latest(spark, base)
        last = F.max(F.struct("rated_at", "movie_id"))
        several = current.where("rating >= 4").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), last.alias("last")).where("n > 1")
        hidden = checkpointed(several.select("user_id", F.col("last.movie_id").alias("movie_id")))
        rest = checkpointed(current.join(hidden, ["user_id", "movie_id"], "left_anti"))

        similar = rec.recommend(rest, checkpointed(rec.item_similarity(rest)), top_n, tie_digits=9)
        by_similarity = similar.select("user_id", "movie_id", F.col("rank").alias("item_similarity"))

        # A movie's rank for a user is its place among all movies, less the better-placed ones that the user still likes.
        popular = rest.groupBy("movie_id").agg(F.count_if(F.col("rating") >= 4).alias("likes"))
        places = checkpointed(global_row_number(popular, [("likes", True), ("movie_id", False)], "place").select("movie_id", "place"))
        wanted = join_stats(hidden, places, ["movie_id"])
        liked = join_stats(rest.where("rating >= 4").select("user_id", "movie_id"), places, ["movie_id"]).select("user_id", F.col("place").alias("liked_place"))
        better = F.count_if(F.col("liked_place") < F.col("place"))
        by_popularity = (
            wanted.join(liked, "user_id", "left").groupBy("user_id", "place").agg(better.alias("better"))
            .select("user_id", (F.col("place") - F.col("better")).cast("int").alias("popularity"))
            .where(F.col("popularity") <= top_n)
        )
        return hidden.join(by_similarity, ["user_id", "movie_id"], "left").join(by_popularity, "user_id", "left")

    return materialize(spark, "hidden_movie_ranks", input_signature(table_path(base, "ratings")), build)


def recommendation_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Hit rate and mean reciprocal rank of a hidden liked movie, by item similarity and by popularity."""
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("found")) for m in ("item_similarity", "popularity")])
    ranks = hidden_movie_ranks(spark, base)
    totals = ranks.agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.struct(F.count(m).alias("hits"), F.sum(1 / F.col(m)).alias("inverse")).alias(m) for m in ("item_similarity", "popularity")],
    )
    return totals.select("n_users", F.inline(methods)).select(
        "method",
        "n_users",
        "found.hits",
        F.try_divide("found.hits", "n_users").alias("hit_rate"),
        F.try_divide(F.coalesce("found.inverse", F.lit(0.0)), F.col("n_users")).alias("mean_reciprocal_rank"),
    )


def factor_training(spark: SparkSession, base: str, length: int = 10, penalty: float = 0.2) -> DataFrame:
    """Matrix factorisation of the current ratings, with its error on each user's last rating.

    The mean and the vectors are saved for scoring.
    """
    sig = input_signature(table_path(base, "ratings"))
    current = latest(spark, base)
    last = F.max(F.struct("rated_at", "movie_id"))
    several = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), last.alias("last")).where("n > 1")
    test_keys = several.select("user_id", F.col("last.movie_id").alias("movie_id"), F.lit(True).alias("in_test"))
    split = checkpointed(
        current.join(test_keys, ["user_id", "movie_id"], "left").select("user_id", "movie_id", "rating", F.coalesce("in_test", F.lit(False)).alias("in_test"))
    )
    train = split.where("NOT in_test")
    mean = train.agg(F.avg("rating")).first()[0]

    vectors = materialize(spark, "rating_factors", sig, lambda: factors.fit(train, mean, length, penalty))
    save_json(spark, state_path(spark, "models", "rating_factors", sig), {"mean": mean})
    scored = factors.predict(split, vectors, mean)
    error, off = F.pow(F.col("rating") - F.col("predicted"), 2), F.pow(F.col("rating") - F.lit(mean), 2)
    test = F.col("in_test")
    return scored.agg(
        F.count_if(~test).alias("n_train"),
        F.count_if(test).alias("n_test"),
        F.sqrt(F.avg(F.when(test, off))).alias("baseline_rmse"),
        F.sqrt(F.avg(F.when(~test, error))).alias("train_rmse"),
        F.sqrt(F.avg(F.when(test, error))).alias("test_rmse"),
    )


# Reference SQL (DuckDB).
LATEST_CTE = """
lr AS (
  SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1)
"""

LATEST_RATINGS_SQL = f"WITH {LATEST_CTE} SELECT * FROM lr"

RATING_SPARSITY_SQL = f"""
WITH {LATEST_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS rated_cells,
       count(DISTINCT user_id) * count(DISTINCT movie_id) AS total_cells,
       (1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT movie_id))) * 100 AS sparsity_pct
FROM lr
"""

SIM_CTE = f"""
{LATEST_CTE},
nrm AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM lr GROUP BY 1),
sim AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, sum(a.rating * b.rating) / (na.norm * nb.norm) AS similarity,
         count(*) AS n_common
  FROM lr a JOIN lr b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  JOIN nrm na ON na.movie_id = a.movie_id JOIN nrm nb ON nb.movie_id = b.movie_id
  GROUP BY a.movie_id, b.movie_id, na.norm, nb.norm)
"""

MOVIE_SIMILARITY_SQL = f"WITH {SIM_CTE} SELECT * FROM sim"

MOVIE_RECOMMENDATIONS_SQL = f"""
WITH {SIM_CTE},
liked AS (SELECT user_id, movie_id FROM lr WHERE rating >= 4),
sym AS (SELECT movie_a AS i, movie_b AS j, similarity FROM sim UNION ALL SELECT movie_b, movie_a, similarity FROM sim),
items AS (SELECT DISTINCT movie_id FROM lr),
cand AS (
  SELECT u.user_id, it.movie_id FROM (SELECT DISTINCT user_id FROM liked) u CROSS JOIN items it
  WHERE NOT EXISTS (SELECT 1 FROM liked l WHERE l.user_id = u.user_id AND l.movie_id = it.movie_id)),
pos AS (SELECT l.user_id, s.j AS movie_id, sum(round(s.similarity * 1e12)::BIGINT) / 1e12 AS score FROM liked l JOIN sym s ON s.i = l.movie_id GROUP BY 1, 2),
sc AS (SELECT c.user_id, c.movie_id, coalesce(p.score, 0.0) AS score FROM cand c LEFT JOIN pos p USING (user_id, movie_id))
SELECT sc.user_id, row_number() OVER (PARTITION BY sc.user_id ORDER BY score DESC, sc.movie_id)::INT AS rank,
       sc.movie_id, m.title, score
FROM sc LEFT JOIN movies m USING (movie_id)
QUALIFY rank <= 7
"""
