"""Rating ingestion, catalog loading and recommendation jobs over ``user_ratings``.

Every job takes ``(spark, source)`` where ``source`` is the folder holding the input
tables.  Clean ratings are the latest valid rating per (user, movie); stand-in factors
built from genres (``genre_taste_factors``) let the model-applying jobs run without a
trained model; the ALS jobs train real factors.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vellum.operators import recommend as rec
from vellum.operators.features import WIDE
from vellum.operators.split import hash_split
from vellum.operators.subspace import row_positions, singular_vectors
from vellum.session import broadcast_if_small, job_dir, job_root, read_table, shuffles_freed, slices, write_parts, write_table
from vellum.sources import catalog as cat
from vellum.sources import files
from vellum.sources import ratings as rt
from vellum.streaming.ratings import merge_rating_batches

PROBE_USERS = [1, 7]
PROBE_MOVIES = [3, 7]
COSINE_PROBE = 3
TOP_K = 10
ALS_RANK = 50
ALS_ITERATIONS = 10
ALS_REG = 0.01
ALS_SEED = 42
TUNED_RANKS = [10, 50]
TUNED_REGS = [0.01, 0.1, 1.0]
# The recommender for newcomers knows the ratings loaded before this time (UTC).
TRAINED_UNTIL = "2026-04-01T00:00:00Z"
NEWCOMER_REG = 0.1
N_TASTES = 10
# Movie genre vectors joined to every rating are broadcast only below this many rows
# (about 200 bytes each, so at most some 40 MB); larger catalogs are shuffled instead.
BROADCAST_ROWS = 200_000
# Rating events for each bucket of a table stored by user.
BUCKET_RATINGS = 4_000_000


# ---------------------------------------------------------------- inputs


def events(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "user_ratings")


def clean(spark: SparkSession, source: str) -> DataFrame:
    """Latest valid rating per (user, movie), computed (not written)."""
    return rt.clean_ratings(events(spark, source))


def clean_parts(ev: DataFrame) -> Iterator[DataFrame]:
    """Clean ratings of the events ``ev``, in parts by user."""
    return (rt.clean_ratings(ev.where(part)) for part in slices(ev.count(), "user_id"))


def stored_clean(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Clean ratings written once to ``<out>/clean`` and read back.

    Jobs that use the clean ratings more than once (factors and the pairs they score)
    read the stored table instead of aggregating all events twice.
    """
    return write_parts(clean_parts(events(spark, source)), f"{out}/clean")


def _catalog(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "movie_catalog")


def genre_codes(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "genre_codes")


def titles(spark: SparkSession, source: str) -> DataFrame:
    return cat.distinct_movies(_catalog(spark, source)).select("movie_id", "title")


# ---------------------------------------------------------------- ingestion


def clean_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Validate rating events, write the clean table and a quarantine of invalid events.

    Tables: ``<run>/clean`` (``user_id, movie_id, rating, rated_at, n_events``) and
    ``<run>/quarantine`` (the invalid events with a ``reason``).  Every run has a new folder.
    """
    out = job_dir(spark, "clean_ratings", source)
    ev = events(spark, source)
    write_table(rt.rejected_events(ev), f"{out}/quarantine")
    return write_table(rt.clean_ratings(ev), f"{out}/clean")


def read_genre_codes(spark: SparkSession, source: str) -> DataFrame:
    return cat.genre_dictionary(genre_codes(spark, source))


def load_movie_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Decode genre flags into ordered names and write one row per movie."""
    decoded = cat.decoded_catalog(_catalog(spark, source), genre_codes(spark, source))
    return write_table(decoded, f"{job_dir(spark, 'load_movie_catalog', source)}/catalog")


def approx_distinct_raters(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct raters per movie over valid events (HyperLogLog++ sketches).

    Sketches are merged map-side, so a movie holding a large share of all events costs
    no more shuffle than any other.
    """
    valid = rt.valid_events(events(spark, source))
    return valid.groupBy("movie_id").agg(F.approx_count_distinct("user_id", 0.02).cast("bigint").alias("raters"))


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Users of the clean ratings split 60/40 by a hash of ``123:<user_id>``.

    The users of the clean table are exactly the users with a valid event, so the split
    reads them straight from the events (one distinct, no per-pair aggregation).
    """
    users = rt.valid_events(events(spark, source)).select("user_id").distinct()
    return hash_split(users, "user_id", seed=123, train_fraction=0.6)


def ratings_of_users(spark: SparkSession, source: str) -> DataFrame:
    """Clean ratings of users 1 and 7, with titles."""
    users = spark.createDataFrame([(u,) for u in PROBE_USERS], "user_id bigint")
    return rt.ratings_of_users(events(spark, source), titles(spark, source), users)


def _top_rated(cl: DataFrame, ttl: DataFrame, k: int = TOP_K) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.asc("movie_id"))
    top = cl.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(ttl, "movie_id", "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating", "title"
    )


def top_rated_titles(spark: SparkSession, source: str) -> DataFrame:
    """Each user's ten highest-rated movies (ties to the lower movie id), with titles."""
    return _top_rated(clean(spark, source), titles(spark, source))


def movie_chart(spark: SparkSession, ratings: str, catalog: str, genres: str, out: str) -> DataFrame:
    """Every movie of the catalog files with its genres, rating count and mean rating.

    ``ratings``, ``catalog`` and ``genres`` are path patterns of raw files.  For each user and
    movie the latest valid rating counts, the higher one on a tie.  Writes invalid rating
    lines with their file name to ``<out>/quarantine``.
    """
    lines = files.read_rating_files(spark, ratings)
    write_table(lines.where("NOT valid").select("source_file", "line"), f"{out}/quarantine")
    latest = rt.clean_ratings(lines.where("valid"))
    stats = latest.groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    movies = cat.decoded_catalog(files.read_catalog_files(spark, catalog), files.read_genre_files(spark, genres))
    chart = movies.join(stats, "movie_id", "left").withColumn("n_ratings", F.coalesce("n_ratings", F.lit(0)))
    return write_table(chart.select("movie_id", "title", "genres", "n_ratings", "mean_rating"), f"{out}/chart")


# ---------------------------------------------------------------- stand-in factors from genres


def genre_vectors(spark: SparkSession, source: str) -> DataFrame:
    """``id, features``: every catalog movie's 0/1 genre flags as a double vector."""
    return cat.movie_genre_vectors(_catalog(spark, source), genre_codes(spark, source)).withColumnRenamed("movie_id", "id")


def taste_factors(spark: SparkSession, source: str, cl: DataFrame | None = None, by_user: bool = False) -> tuple[DataFrame, DataFrame]:
    """(user factors, movie factors) built from genre flags and ratings.

    A movie's vector is its 0/1 genre flags.  A user's vector is the mean over the user's
    clean ratings of catalog movies of ``(rating - 3) * movie vector`` (zeros when the
    user rated no catalog movie).  ``by_user`` says that the ratings ``cl`` lie together by user.
    """
    movies = genre_vectors(spark, source)
    width = cat.dictionary_width(genre_codes(spark, source))
    mv = movies.select(F.col("id").alias("movie_id"), F.col("features").alias("mf"))
    small, n = mv.count() <= BROADCAST_ROWS, 0 if by_user else (events(spark, source) if cl is None else cl).count()
    if cl is None:
        cl = rt.clean_ratings(rec.by_user(events(spark, source), n)) if small else clean(spark, source)
    elif small and not by_user:
        cl = rec.by_user(cl.select("user_id", "movie_id", "rating"), n)
    joined = cl.select("user_id", "movie_id", "rating").join(F.broadcast(mv) if small else mv, "movie_id", "left")
    if not small:
        joined = rec.by_user(joined, n)
    centered = F.col("rating") - 3.0
    if width > WIDE:
        # One aggregate at any width, instead of one for each genre.
        liked = F.coalesce(F.transform("mf", lambda x: x * centered), F.array_repeat(F.lit(0.0), width))
        per_user = joined.groupBy("user_id").agg(F.greatest(F.count("mf"), F.lit(1)).alias("n"), Summarizer.sum(array_to_vector(liked)).alias("s"))
        return per_user.select(F.col("user_id").alias("id"), F.transform(vector_to_array("s"), lambda x: x / F.col("n")).alias("features")), movies
    aggs = [F.sum(F.when(F.col("mf").isNotNull(), centered * F.col("mf")[j])).alias(f"s{j}") for j in range(width)]
    per_user = joined.groupBy("user_id").agg(F.count("mf").alias("n"), *aggs)
    users = per_user.select(
        F.col("user_id").alias("id"),
        F.array(
            *[F.when(F.col("n") > 0, F.col(f"s{j}") / F.col("n")).otherwise(F.lit(0.0)) for j in range(width)]
        ).alias("features"),
    )
    return users, movies


def genre_taste_factors(spark: SparkSession, source: str) -> DataFrame:
    users, movies = taste_factors(spark, source)
    return rec.factor_table(users, movies)


def predict_ratings_given_factors(spark: SparkSession, source: str) -> DataFrame:
    cl = stored_clean(spark, source, job_dir(spark, "predict_ratings_given_factors", source))
    users, movies = taste_factors(spark, source, cl)
    pairs = cl.select("user_id", "movie_id", "rating")
    return rec.predict_pairs(pairs, users, movies).select("user_id", "movie_id", "rating", "predicted")


def rating_errors_given_factors(spark: SparkSession, source: str) -> DataFrame:
    return rec.squared_error_summary(predict_ratings_given_factors(spark, source))


def rating_errors_by_user(spark: SparkSession, source: str) -> DataFrame:
    """How well the genre tastes of each user predict their ratings: mean squared error and mean excess.

    Stores the clean ratings bucketed by user.  Tastes, predictions and errors all go by user,
    so none of these steps shuffles the ratings while the catalog fits in a broadcast.
    """
    buckets = max(spark.sparkContext.defaultParallelism, 1 + events(spark, source).count() // BUCKET_RATINGS)
    cl = rt.store_by_user(clean(spark, source), f"{job_dir(spark, 'rating_errors_by_user', source)}/clean", buckets)
    users, movies = taste_factors(spark, source, cl, by_user=True)
    predicted = rec.predict_pairs(cl.select("user_id", "movie_id", "rating"), users, broadcast_if_small(movies, BROADCAST_ROWS))
    excess = F.col("predicted") - F.col("rating")
    return predicted.groupBy("user_id").agg(F.count("*").alias("n_pairs"), F.avg(excess * excess).alias("mse"), F.avg(excess).alias("mean_excess"))


def _recommend(users: DataFrame, movies: DataFrame, k: int = TOP_K, shared_vectors: bool = False) -> DataFrame:
    """Top-k movies per user; ``shared_vectors`` scores each distinct movie vector once."""
    top = rec.top_k_collapsed(users, movies, k) if shared_vectors else rec.top_k_by_dot(users, movies, k)
    return top.select(F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"), "score")


def recommend_top_k_given_factors(spark: SparkSession, source: str) -> DataFrame:
    """Ten best catalog movies per user from genre taste factors, rated movies included.

    Genre vectors repeat across many movies, so each distinct vector is scored once.  The
    user factors (an aggregation over all ratings) are stored once, so sizing the scoring
    blocks and scoring itself both read the stored table.
    """
    out = job_dir(spark, "recommend_top_k_given_factors", source)
    users, movies = taste_factors(spark, source)
    users = write_table(users, f"{out}/user_factors")
    return _recommend(users, movies, shared_vectors=True)


def average_precision_at_k(spark: SparkSession, source: str) -> DataFrame:
    out = job_dir(spark, "average_precision_at_k", source)
    cl = stored_clean(spark, source, out)
    users, movies = taste_factors(spark, source, cl)
    recs = _recommend(write_table(users, f"{out}/user_factors"), movies, shared_vectors=True)
    return rec.average_precision_at_k(recs, cl.select("user_id", "movie_id"), cl.select("user_id"), TOP_K)


def recommendation_hits(spark: SparkSession, source: str) -> DataFrame:
    out = job_dir(spark, "recommendation_hits", source)
    cl = stored_clean(spark, source, out)
    users, movies = taste_factors(spark, source, cl)
    recs = _recommend(write_table(users, f"{out}/user_factors"), movies, shared_vectors=True)
    n, pair = cl.count(), ["user_id", "movie_id"]
    return rec.by_user(recs, n, *pair).join(rec.by_user(cl.select(*pair, "rating"), n, *pair), pair).select(
        "user_id", "movie_id", "rank", "rating"
    )


def _movie_vector(movies: DataFrame, movie_id: int) -> list[float] | None:
    row = movies.where(F.col("id") == movie_id).select("features").first()
    return None if row is None else [float(x) for x in row["features"]]


def cosine_to_probe(spark: SparkSession, source: str) -> DataFrame:
    """Cosine of every catalog movie's genre vector with movie 3's."""
    movies = genre_vectors(spark, source)
    probe = _movie_vector(movies, COSINE_PROBE)
    return rec.cosine_to(movies, probe).select(F.col("id").alias("movie_id"), "cosine")


def similar_movies(spark: SparkSession, source: str) -> DataFrame:
    """The ten movies closest by cosine to movies 3 and 7, each probe excluded."""
    movies = genre_vectors(spark, source)
    probes = {}
    for pid in PROBE_MOVIES:
        vec = _movie_vector(movies, pid)
        if vec is not None:
            probes[pid] = vec
    return rec.most_similar(movies, probes, TOP_K).select(
        "probe_id", "rank", F.col("id").alias("movie_id"), "cosine"
    )


def approx_similar_movies(spark: SparkSession, source: str) -> DataFrame:
    """Ten nearest neighbours by cosine for every catalog movie with a non-zero vector.

    Vectors are normalised to unit length so the dot product is the cosine.  Movies that
    share a genre vector are scored once per distinct vector and expanded through their
    lowest ids, so the work grows with the number of distinct vectors squared plus a
    bounded number of candidates per movie, and the result is the exact top ten.
    """
    movies = genre_vectors(spark, source)
    unit = rec.normalized(movies)
    top = rec.top_k_collapsed(unit, unit, TOP_K, exclude_self=True)
    return top.select(F.col("qid").alias("movie_id"), "rank", F.col("cid").alias("neighbor_id"), F.col("score").alias("cosine"))


# ---------------------------------------------------------------- trained factors


def trained_factors(spark: SparkSession, source: str, reg: float = ALS_REG, implicit: bool = False,
                    job: str = "als_explicit_factors") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Train ALS on the clean ratings and write both factor tables; returns (clean, users, movies)."""
    out = job_dir(spark, job, source)
    cl = stored_clean(spark, source, out)
    users, movies = rec.fit_als(cl, ALS_RANK, ALS_ITERATIONS, reg, implicit=implicit, seed=ALS_SEED)
    users = write_table(users, f"{out}/user_factors")
    movies = write_table(movies, f"{out}/movie_factors")
    return cl, users, movies


def als_explicit_factors(spark: SparkSession, source: str) -> DataFrame:
    """Rank-50 explicit ALS factors of the clean ratings (regularization 0.01)."""
    _, users, movies = trained_factors(spark, source)
    return rec.factor_table(users, movies)


def als_implicit_factors(spark: SparkSession, source: str) -> DataFrame:
    """Rank-50 implicit-feedback ALS factors, ratings used as confidences (alpha 1.0)."""
    _, users, movies = trained_factors(spark, source, implicit=True, job="als_implicit_factors")
    return rec.factor_table(users, movies)


def similar_movies_from_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Ten nearest other movies of every rated movie, by cosine of factors trained on the ratings.

    Movies whose factors are all zero take no part.
    """
    _, _, movies = trained_factors(spark, source, job="similar_movies_from_ratings")
    unit = rec.normalized(movies)
    top = rec.top_k_by_dot(unit, unit, TOP_K, exclude_self=True)
    return top.select(F.col("qid").alias("movie_id"), "rank", F.col("cid").alias("neighbor_id"), F.col("score").alias("cosine"))


def als_training_error(spark: SparkSession, source: str) -> DataFrame:
    """Mean squared error of trained explicit factors over every clean pair they were trained on."""
    cl, users, movies = trained_factors(spark, source)
    pairs = cl.select("user_id", "movie_id", "rating")
    errors = rec.squared_error_summary(rec.predict_pairs(pairs, users, movies)).select("mse")
    n_pairs = cl.agg(F.count(F.lit(1)).alias("n_pairs"))
    # Both sides are single-row aggregates, so this join pairs one row with one row.
    return n_pairs.join(errors, how="left").select("n_pairs", "mse")


def recommend_for_user(spark: SparkSession, source: str) -> DataFrame:
    """Train factors, recommend ten catalog movies to every user and measure AP@10.

    Writes the factor tables, the recommendations, AP@10 per user and its mean.
    """
    cl, users, movies = trained_factors(spark, source)
    in_catalog = movies.join(titles(spark, source).select(F.col("movie_id").alias("id")), "id", "left_semi")
    out = job_dir(spark, "recommend_for_user", source)
    recs = write_table(_recommend(users, in_catalog), f"{out}/recommendations")
    rated = cl.select("user_id", "movie_id")
    ap = write_parts(
        (
            rec.average_precision_at_k(recs.where(part), rated.where(part), rated.where(part).select("user_id"), TOP_K)
            for part in slices(cl.count(), "user_id")
        ),
        f"{out}/ap_per_user",
    )
    write_table(ap.agg(F.count(F.lit(1)).alias("n_users"), F.avg("ap").alias("mean_ap")), f"{out}/mean_ap")
    return recs


def compare_rated_and_recommended(spark: SparkSession, source: str) -> DataFrame:
    """For users 1 and 7: titles of their ten top-rated and ten recommended movies, by title."""
    cl, users, movies = trained_factors(spark, source)
    ttl = titles(spark, source)
    # Neither all ratings nor all factors are shuffled for a few users.
    probe_users = F.broadcast(spark.createDataFrame([(u,) for u in PROBE_USERS], "user_id bigint"))
    rated = _top_rated(cl.join(probe_users, "user_id", "left_semi"), ttl).select(
        "user_id", F.lit("rated").alias("kind"), "movie_id", "title", F.col("rating").alias("value")
    )
    picked = users.join(probe_users.withColumnRenamed("user_id", "id"), "id", "left_semi")
    in_catalog = movies.join(ttl.select(F.col("movie_id").alias("id")), "id", "left_semi")
    recommended = _recommend(picked, in_catalog).join(ttl, "movie_id", "left").select(
        "user_id", F.lit("recommended").alias("kind"), "movie_id", "title", F.col("score").alias("value")
    )
    both = rated.unionByName(recommended)
    w = Window.partitionBy("user_id", "kind").orderBy(F.asc_nulls_last("title"), F.asc("movie_id"))
    return both.select(
        "user_id", "kind", F.row_number().over(w).cast("int").alias("position"), "movie_id", "title", "value"
    )


def recommend_to_new_users(spark: SparkSession, source: str) -> DataFrame:
    """Ten movies for every user who arrived after the recommender was trained.

    Factors are trained on the ratings loaded before ``TRAINED_UNTIL``.  A newcomer's factors
    are fitted to their own ratings with the movie factors left as they are, so newcomers do
    not influence each other.  Writes both factor tables.
    """
    out = job_dir(spark, "recommend_to_new_users", source)
    ev = events(spark, source)
    known = write_parts(clean_parts(ev.where(F.col("loaded_at") < F.lit(TRAINED_UNTIL).cast("timestamp"))), f"{out}/known")
    new = (
        rt.clean_ratings(ev.where(part)).join(known.where(part).select("user_id").distinct(), "user_id", "left_anti")
        for part in slices(ev.count(), "user_id")
    )
    new = write_parts((part.select("user_id", "movie_id", "rating") for part in new), f"{out}/new_ratings")
    if known.isEmpty():
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, score double")
    _, movies = rec.fit_als(known, ALS_RANK, ALS_ITERATIONS, NEWCOMER_REG, seed=ALS_SEED)
    movies = write_table(movies, f"{out}/movie_factors")
    users = write_table(rec.fold_in_users(new, movies, NEWCOMER_REG), f"{out}/new_user_factors")
    return write_table(_recommend(users, movies), f"{out}/recommendations")


def taste_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """The ten main dimensions of taste in all ratings, and how strongly each movie belongs to each.

    Singular value decomposition of ratings less their movie's mean.  Signs make the largest
    loading of a component positive.  Writes each user's position on every component.
    """
    out = job_dir(spark, "taste_dimensions", source)
    cl = stored_clean(spark, source, out)
    means = cl.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    means = write_table(means.join(titles(spark, source), "movie_id", "left"), f"{out}/movies")
    off = cl.join(broadcast_if_small(means.select("movie_id", "mean"), BROADCAST_ROWS), "movie_id")
    entries = off.select(F.col("user_id").alias("r"), F.col("movie_id").alias("c"), (F.col("rating") - F.col("mean")).alias("x")).where("x != 0")
    entries = write_table(entries, f"{out}/entries")
    values, vectors = singular_vectors(entries, N_TASTES)
    if values:
        largest = [F.max_by(F.col("v")[i], F.struct(F.abs(F.col("v")[i]), -F.col("c"))) for i in range(len(values))]
        signs = [1.0 if x >= 0 else -1.0 for x in vectors.agg(*largest).first()]
        vectors = vectors.select("c", F.zip_with("v", F.lit(signs), lambda x, sign: x * sign).alias("v"))
        write_table(row_positions(entries, values, vectors).select(F.col("r").alias("user_id"), F.col("u").alias("position")), f"{out}/user_positions")
    else:
        return spark.createDataFrame([], "component int, movie_id bigint, title string, singular_value double, loading double")
    loading = F.coalesce(F.col("v")[F.col("component") - 1], F.lit(0.0))
    components = F.explode(F.array(*(F.struct(F.lit(i + 1).alias("component"), F.lit(s).alias("singular_value")) for i, s in enumerate(values))))
    rows = means.join(vectors.withColumnRenamed("c", "movie_id"), "movie_id", "left")
    result = rows.select("movie_id", "title", "v", components.alias("x")).select("movie_id", "title", "v", "x.*")
    return write_table(result.select("component", "movie_id", "title", "singular_value", loading.alias("loading")), f"{out}/loadings")


# ---------------------------------------------------------------- incremental ingestion


def upsert_rating_batches(spark: SparkSession, source: str) -> DataFrame:
    """Merge every not-yet-merged daily load batch into the stored current-ratings table.

    The table and its manifest of merged batches live under the job folder, so a rerun
    (or a restart after a stop) resumes at the first unmerged batch.
    """
    table = f"{job_root(spark, 'upsert_rating_batches', source)}/table"
    return merge_rating_batches(events(spark, source), table)


# ---------------------------------------------------------------- held-out evaluation


def split_pairs(ratings: DataFrame) -> DataFrame:
    """Ratings plus ``split``: 60 % train, 40 % test, by a hash of ``123:<user_id>:<movie_id>``."""
    keyed = ratings.withColumn("pair", F.concat_ws(":", F.col("user_id").cast("string"), F.col("movie_id").cast("string")))
    return hash_split(keyed, "pair", seed=123, train_fraction=0.6).drop("pair")


def stored_split(spark: SparkSession, source: str, out: str) -> DataFrame:
    """The clean ratings with their side of the split, written once to ``<out>/split``."""
    return write_parts(map(split_pairs, clean_parts(events(spark, source))), f"{out}/split")


def tune_rating_model(spark: SparkSession, source: str) -> DataFrame:
    """Compare ranks and regularization strengths by error on held-out ratings, then train the best on all.

    Factors are trained on 60 % of the clean ratings; held-out pairs count where user and
    movie occur in training.  ``mean_mse`` is the error of predicting the mean training
    rating for the same pairs.  Writes the factors of the best setting, trained on all ratings.
    """
    out = job_dir(spark, "tune_rating_model", source)
    split = stored_split(spark, source, out)
    train = split.where("split = 'train'").select("user_id", "movie_id", "rating")
    test = split.where("split = 'test'").select("user_id", "movie_id", "rating")
    n_train, mean = train.agg(F.count("*"), F.avg("rating")).first()

    results = []
    for rank, reg in [(rank, reg) for rank in TUNED_RANKS for reg in TUNED_REGS]:
        errors = (0, None, None)
        if n_train:
            users, movies = rec.fit_als(train, rank, ALS_ITERATIONS, reg, seed=ALS_SEED)
            error, plain = F.pow(F.col("rating") - F.col("predicted"), 2), F.pow(F.col("rating") - F.lit(mean), 2)
            with shuffles_freed(spark):
                errors = tuple(rec.predict_pairs(test, users, movies).agg(F.count("*"), F.avg(error), F.avg(plain)).first())
        results.append((rank, reg, n_train, *errors))

    measured = [(mse, rank, reg) for rank, reg, _, _, mse, _ in results if mse is not None]
    best = min(measured)[1:] if measured else None
    if best:
        users, movies = rec.fit_als(split, best[0], ALS_ITERATIONS, best[1], seed=ALS_SEED)
        write_table(users, f"{out}/user_factors")
        write_table(movies, f"{out}/movie_factors")
    return spark.createDataFrame(
        [(*r, r[:2] == best) for r in results],
        "rank int, reg_param double, n_train bigint, n_scored bigint, mse double, mean_mse double, best boolean",
    )


def holdout_average_precision(spark: SparkSession, source: str) -> DataFrame:
    """AP@10 of explicit-ALS recommendations measured on held-out ratings.

    Clean ratings are split 60/40 by a hash of ``123:<user_id>:<movie_id>``.  Factors are
    trained on the training side; every user with trained factors and at least one
    held-out rating gets the ten best catalog movies it did not rate in training (exactly:
    each user over-fetches as many extra candidates as it has training ratings, and those
    are removed by an anti join), and AP@10 is computed against the held-out movies.
    Writes the per-user table and the mean; returns ``user_id, n_heldout, ap``.
    """
    out = job_dir(spark, "holdout_average_precision", source)
    split = stored_split(spark, source, out)
    train = split.where(F.col("split") == "train").select("user_id", "movie_id", "rating")
    test = split.where(F.col("split") == "test").select("user_id", "movie_id")
    users, movies = rec.fit_als(train, ALS_RANK, ALS_ITERATIONS, ALS_REG, seed=ALS_SEED)
    users = write_table(users, f"{out}/user_factors")
    movies = write_table(movies, f"{out}/movie_factors")
    in_catalog = movies.join(titles(spark, source).select(F.col("movie_id").alias("id")), "id", "left_semi")
    held = test.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_heldout"))
    seen = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    queries = (
        users.join(held.select(F.col("user_id").alias("id")), "id", "left_semi")
        .join(seen.withColumnRenamed("user_id", "id"), "id", "left")
        .fillna(0, ["n_seen"])
    )
    w = Window.partitionBy("user_id").orderBy(F.desc(F.round("score", rec.SCORE_DECIMALS)), F.asc("movie_id"))

    def recommended(of_query: Column, of_user: Column) -> DataFrame:
        raw = rec.top_k_by_dot(queries.where(of_query), in_catalog, TOP_K, extra="n_seen").select(
            F.col("qid").alias("user_id"), F.col("cid").alias("movie_id"), "score"
        )
        unseen = raw.join(train.where(of_user).select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
        return unseen.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= TOP_K)

    def precision(part: Column) -> DataFrame:
        scored = held.where(part).join(users.select(F.col("id").alias("user_id")).where(part), "user_id", "left_semi")
        ap = rec.average_precision_at_k(recs.where(part), test.where(part), scored, TOP_K)
        return ap.join(scored, "user_id").select("user_id", "n_heldout", "ap")

    by_id, parts = (slices(split.count(), key) for key in ("id", "user_id"))
    recs = write_parts(map(recommended, by_id, parts), f"{out}/recommendations")
    result = write_parts(map(precision, parts), f"{out}/ap_per_user")
    write_table(result.agg(F.count(F.lit(1)).alias("n_users"), F.avg("ap").alias("mean_ap")), f"{out}/mean_ap")
    return result
