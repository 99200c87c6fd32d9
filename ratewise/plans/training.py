"""Training runs: filter, index, split, fit explicit ALS, recommend, evaluate and record.

A run writes its artifacts under one run folder (in the session's shared checkpoint folder
unless a folder is given): user and item index maps, the seen training pairs, the model, the
all-user recommendations as nested JSON, the metrics record and a manifest that lists only
what was written. Scalars (counts, errors, metric means) come back to the driver as one small
record; all data stays distributed.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import hash_fraction, utc_month
from ratewise.operators import sinks
from ratewise.operators.als import (AlsParams, IndexedRatings, fit_als, index_ratings,
                                    item_vectors, predict, user_vectors)
from ratewise.operators.cleaning import min_activity
from ratewise.operators.frames import count_part, part, tagged_union
from ratewise.operators.metrics import per_user_metrics
from ratewise.operators.popularity import item_popularity
from ratewise.operators.ranking import (blend_popularity, nest_recommendations, rec_order,
                                        renumber)
from ratewise.operators.scoring import top_k_by_dot_product
from ratewise.operators.split import exact_fraction_split, per_user_split
from ratewise.plans.movies import silver_ratings
from ratewise.plans.ratings import POSITIVE_THRESHOLD
from ratewise.session import run_folder
from ratewise.sources.reviews import training_ratings
from ratewise.sources.tables import read_table

# Grid of the hyper-parameter sweep, in grid order: rank x regParam, 10 iterations.
SWEEP_RANKS = (8, 12, 16)
SWEEP_REG_PARAMS = (0.05, 0.1)
SWEEP_MAX_ITER = 10

RANKING_METRICS = ("precision_at_k", "recall_at_k", "ndcg_at_k")


@dataclass
class PreparedData:
    split: DataFrame
    rows: DataFrame
    indexed: IndexedRatings
    train: DataFrame
    test: DataFrame

    split_mode: str = "global"

    def release(self) -> None:
        self.split.unpersist()
        self.rows.unpersist()


@dataclass
class SavedRun:
    """What a training run left to score with: model, index maps, parameters, mean rating and the
    ``(user_id, item_id)`` pairs it was trained on."""
    model: ALSModel
    user_map: DataFrame
    item_map: DataFrame
    params: AlsParams
    mean: float
    seen: DataFrame


def load_run(spark: SparkSession, run_dir: str) -> SavedRun:
    """The model of an earlier run with the maps it was fitted on."""
    record = json.loads(spark.read.text(f"{run_dir}/metrics").first()["value"])
    return SavedRun(ALSModel.load(f"{run_dir}/model"), spark.read.parquet(f"{run_dir}/user_map"),
                    spark.read.parquet(f"{run_dir}/item_map"),
                    replace(AlsParams(), **record["als_hparams"]), record["mean_rating"],
                    spark.read.parquet(f"{run_dir}/seen").withColumnRenamed("business_id", "item_id"))


def prepare_training_data(ratings: DataFrame, min_ratings: int = 5, fraction: float = 0.8,
                          seed: int = 42, saved: SavedRun | None = None,
                          row_id: str | None = None) -> PreparedData:
    """Keep users with >= ``min_ratings`` rows, index ids, split exactly ``fraction`` to train.

    Ids keep their indices of a ``saved`` run. With ``row_id``, a column that is unique per row,
    every user's ratings are split so that each user keeps a training row.
    """
    columns = ["user_id", "item_id", "rating", *([row_id] if row_id else [])]
    rows = (min_activity(ratings.select(*columns), min_ratings)
            .persist(StorageLevel.MEMORY_AND_DISK))
    indexed = (index_ratings(rows, saved.user_map, saved.item_map) if saved
               else index_ratings(rows))
    if row_id:
        split = per_user_split(indexed.ratings, row_id, 1 - fraction, seed)
    else:
        split = exact_fraction_split(indexed.ratings, fraction, seed, ["user_id", "item_id"],
                                     ["user_id", "item_id", "rating"])
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    return PreparedData(split, rows, indexed, train, test, "per_user" if row_id else "global")


def evaluate_model(model: ALSModel, data: PreparedData, k: int = 10,
                   threshold: float = POSITIVE_THRESHOLD, precision: str = "recs",
                   recs: DataFrame | None = None, mean: float = 0.0, sample: float = 1.0) -> dict:
    """RMSE vs. the train-mean baseline on warm test rows, and ranking metrics at k.

    Recommendations are each user's top-k items not seen in training; positives are test
    ratings >= ``threshold``; means are over users having both. Everything comes back from a
    single aggregate over the training ratings, the warm predictions and the per-user metrics.
    With ``sample`` below 1, only that random share of the users with positives is ranked.
    ``mean`` is added to predictions of a model that was fitted on ratings less their mean.
    The baseline uses ``sum((r - m)^2) = sum(r^2) - 2 m sum(r) + n m^2`` with the train mean m.
    """
    train = data.train.where(F.col("user_idx").isNotNull() & F.col("item_idx").isNotNull())
    warm = (data.test.join(train.select("user_idx").distinct(), "user_idx", "left_semi")
            .join(train.select("item_idx").distinct(), "item_idx", "left_semi"))
    pred = predict(model, warm).select("rating", (F.col("score") + F.lit(mean)).alias("score"))
    truth = (data.test.where((F.col("rating") >= F.lit(threshold)) & F.col("item_id").isNotNull())
             .select("user_id", "item_id").distinct())
    if sample < 1:
        truth = truth.where(hash_fraction(42, "user_id") < F.lit(sample))
    if recs is None:
        # Only users with positives enter the ranking metrics, so only they are scored.
        recs = recommend(model, data, k, users=truth.select("user_id"))
    stacked = tagged_union({"t": train.select("rating"), "p": pred,
                            "u": per_user_metrics(recs, truth, k),
                            "s": truth.select("user_id").distinct()})
    err = F.col("rating") - F.col("score")
    row = stacked.agg(
        F.avg(part("t", "rating")).alias("train_mean"),
        F.sum(part("p", err * err)).alias("sse"),
        F.sum(part("p", "rating")).alias("sr"),
        F.sum(part("p", F.col("rating") * F.col("rating"))).alias("srr"),
        count_part("p").alias("n"),
        F.avg(part("u", "precision")).alias("precision_at_k"),
        F.avg(part("u", "precision_k")).alias("precision_sweep"),
        F.avg(part("u", "recall")).alias("recall_at_k"),
        F.avg(part("u", "ndcg")).alias("ndcg_at_k"),
        F.avg(part("u", "ap")).alias("map_at_k"),
        count_part("u").alias("users"), count_part("s").alias("truth_users")).first()
    n, m = row["n"], row["train_mean"] or 0.0
    rmse = math.sqrt(row["sse"] / n) if n else None
    baseline = (math.sqrt(max(0.0, (row["srr"] - 2 * m * row["sr"] + n * m * m) / n))
                if n else None)

    def average(name):
        return row[name] if row[name] is not None else 0.0

    p = average("precision_at_k") if precision == "recs" else average("precision_sweep")
    return {"rmse": rmse, "baseline_rmse": baseline, "eval_rows": n,
            "precision_at_k": p, "recall_at_k": average("recall_at_k"),
            "ndcg_at_k": average("ndcg_at_k"), "map_at_k": average("map_at_k"),
            "eval_users": row["users"], "truth_users": row["truth_users"]}


def recommend(model: ALSModel, data: PreparedData, k: int = 10,
              users: DataFrame | None = None) -> DataFrame:
    """Exact top-k items not seen in training, ``(user_id, rank, item_id, score)``, for every
    user of the model or only for ``users``."""
    vectors = user_vectors(model, data.indexed.user_map)
    if users is not None:
        vectors = vectors.join(users.distinct(), "user_id", "left_semi")
    return top_k_by_dot_product(vectors, item_vectors(model, data.indexed.item_map), k,
                                exclude=data.train.select("user_id", "item_id"))


def _counts(data: PreparedData, threshold: float) -> dict:
    """Rows, users, items and the split sizes, from one aggregate over the split."""
    row = data.split.agg(
        F.countDistinct("user_id").alias("users"), F.countDistinct("item_id").alias("items"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "test").alias("test_rows"),
        F.count_if((F.col("side") == "test") & (F.col("rating") >= F.lit(threshold)))
        .alias("test_pos_rows")).first()
    return row.asDict()


def _write_record(spark: SparkSession, record: dict, path: str) -> str:
    return sinks.write_text(spark.createDataFrame([(json.dumps(record),)], "value string"), path)


def run_training(spark: SparkSession, ratings: DataFrame, in_path: str,
                 params: AlsParams = AlsParams(), k: int = 10,
                 threshold: float = POSITIVE_THRESHOLD, run_dir: str | None = None,
                 saved: SavedRun | None = None, write_recs: bool = True,
                 data: PreparedData | None = None, sample: float = 1.0,
                 pop_alphas: tuple[float, ...] = ()) -> dict:
    """One full run; returns the run record. ``saved`` is scored instead of fitting a model.
    ``data`` is used instead of preparing ``ratings`` and stays cached for further runs.
    Ranking metrics cover a random share ``sample`` of the users. For each of ``pop_alphas`` the
    record also tells the quality of lists reordered by that weight of the items' popularity.

    The model is fitted on ratings less their training mean, which predictions get back: with
    plain ratings, regularisation pulls the predictions for rare users and items towards 0.
    """
    run_dir = run_dir or run_folder(spark, "runs")
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    shared = data is not None
    data = data or prepare_training_data(ratings, saved=saved)
    artifacts = {}
    try:
        artifacts["user_map"] = sinks.write_parquet(data.indexed.user_map, f"{run_dir}/user_map")
        artifacts["item_map"] = sinks.write_parquet(data.indexed.item_map, f"{run_dir}/item_map")
        artifacts["seen"] = sinks.write_parquet(
            data.train.select("user_id", F.col("item_id").alias("business_id")).distinct(),
            f"{run_dir}/seen")
        if saved:
            model, params, mean = saved.model, saved.params, saved.mean
        else:
            mean = data.train.agg(F.avg("rating")).first()[0]
            if mean is None:
                raise ValueError(f"no ratings to train on in {in_path}: no user has enough of them")
            model = fit_als(data.train.withColumn("rating", F.col("rating") - F.lit(mean)), params)
            model.write().save(f"{run_dir}/model")
            artifacts["model"] = f"{run_dir}/model"
        recs = (recommend(model, data, k).withColumn("score", F.col("score") + F.lit(mean))
                .persist(StorageLevel.MEMORY_AND_DISK))
        if write_recs:
            artifacts["recs_json"] = sinks.write_json(nest_recommendations(recs),
                                                      f"{run_dir}/recs_json")
        quality = evaluate_model(model, data, k, threshold, recs=recs, mean=mean, sample=sample)
        popularity = item_popularity(data.train)
        blends = []
        for alpha in pop_alphas:
            blended = renumber(blend_popularity(recs, popularity, alpha), rec_order("final_score"))
            q = evaluate_model(model, data, k, threshold, recs=blended, mean=mean, sample=sample)
            blends.append({"pop_alpha": alpha, **{m: q[m] for m in RANKING_METRICS}})
        counts = _counts(data, threshold)
        recs.unpersist()
    finally:
        if not shared:
            data.release()
    record = {
        "ts": started, "in_path": in_path, "run_dir": run_dir, "k": k, "pos_thresh": threshold,
        "metrics": {key: quality[key] for key in RANKING_METRICS},
        "rmse": quality["rmse"], "baseline_rmse": quality["baseline_rmse"],
        "map_at_10": quality["map_at_k"] if k == 10 else None,
        "als_hparams": params.record(), "mean_rating": mean,
        "counts": counts, "split": data.split_mode,
        "sample_fraction": sample, "sampled_users": quality["truth_users"], "blends": blends,
    }
    artifacts["metrics"] = _write_record(spark, record, f"{run_dir}/metrics")
    manifest = {"run_dir": run_dir, "artifacts": artifacts,
                "params": {"k": k, "pos_thresh": threshold, "als": params.record(),
                           "split_seed": 42, "eval_only": saved is not None},
                "data": {"in_path": in_path, "rows": counts["rows"]}}
    _write_record(spark, manifest, f"{run_dir}/manifest")
    return record


def _run_row(spark: SparkSession, record: dict, with_ranking: bool = True) -> DataFrame:
    """The run record as a one-row frame read back from the written metrics file."""
    back = spark.read.schema(
        "counts struct<users bigint, items bigint, rows bigint, train_rows bigint, "
        "test_rows bigint>, rmse double, baseline_rmse double, "
        "metrics struct<precision_at_k double, recall_at_k double, ndcg_at_k double>"
    ).json(f"{record['run_dir']}/metrics")
    cols = [F.col("counts.users").alias("users"), F.col("counts.items").alias("items"),
            F.col("counts.rows").alias("rows"), F.col("counts.train_rows").alias("train_rows"),
            F.col("counts.test_rows").alias("test_rows"), "rmse", "baseline_rmse"]
    if with_ranking:
        cols += [F.col("metrics.precision_at_k").alias("precision_at_k"),
                 F.col("metrics.recall_at_k").alias("recall_at_k"),
                 F.col("metrics.ndcg_at_k").alias("ndcg_at_k")]
    return back.select(*cols)


def train_als_run(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                  params: AlsParams = AlsParams()) -> DataFrame:
    """Full training run on current review ratings; returns the run's counts and quality."""
    ratings = training_ratings(read_table(spark, data_dir, "reviews"))
    record = run_training(spark, ratings, f"{data_dir}/reviews.parquet", params, run_dir=run_dir)
    return _run_row(spark, record)


def train_als_run_regularised(spark: SparkSession, data_dir: str, run_dir: str | None = None
                              ) -> DataFrame:
    """The full training run with a regularisation of 0.1, on the same split."""
    ratings = training_ratings(read_table(spark, data_dir, "reviews"))
    record = run_training(spark, ratings, f"{data_dir}/reviews.parquet",
                          AlsParams(regParam=0.1), run_dir=run_dir)
    return _run_row(spark, record)


def training_run_with_options(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              sample: float = 0.1, pop_alphas: tuple[float, ...] = (0.0, 0.05)
                              ) -> DataFrame:
    """Training run with a split per user and metrics on a sample of users; one row for each
    weight of popularity, to show what reordering the lists by it does to their quality."""
    ratings = training_ratings(read_table(spark, data_dir, "reviews"), ["review_id"])
    data = prepare_training_data(ratings, row_id="review_id")
    try:
        record = run_training(spark, ratings, f"{data_dir}/reviews.parquet", run_dir=run_dir,
                              data=data, sample=sample, pop_alphas=pop_alphas)
    finally:
        data.release()
    back = spark.read.schema(
        "counts struct<users bigint, items bigint, rows bigint, train_rows bigint, test_rows bigint>,"
        "sampled_users bigint, blends array<struct<pop_alpha double, precision_at_k double, "
        "recall_at_k double, ndcg_at_k double>>").json(f"{record['run_dir']}/metrics")
    return (back.select("counts.*", "sampled_users", F.explode("blends").alias("b"))
            .select("b.pop_alpha", "users", "items", "rows", "train_rows", "test_rows",
                    "sampled_users", *[f"b.{m}" for m in RANKING_METRICS]))


def rolling_backtest(spark: SparkSession, data_dir: str, k: int = 10,
                     params: AlsParams = AlsParams(rank=16, regParam=0.1, maxIter=8)) -> DataFrame:
    """For each calendar year but the first, train on all earlier years and test on that year.

    ``cold_rows`` are the year's ratings whose user or item is not in training. Errors are null in
    a year without test rows; ranking metrics are 0 when no user counts.
    """
    ratings = (training_ratings(read_table(spark, data_dir, "reviews"), ["review_date"])
               .withColumn("year", F.year(utc_month("review_date"))).drop("review_date")
               .persist(StorageLevel.MEMORY_AND_DISK))
    sizes = {r["year"]: r["count"] for r in ratings.groupBy("year").count().collect()}
    rows = [_backtest_year(ratings, year, sizes[year], k, params) for year in sorted(sizes)[1:]]
    ratings.unpersist()
    return spark.createDataFrame(
        rows, "year int, train_rows bigint, test_rows bigint, cold_rows bigint, rmse double, "
        "baseline_rmse double, precision_at_k double, recall_at_k double, ndcg_at_k double")


def save_full_run(ratings: DataFrame, run_dir: str, in_path: str, params: AlsParams, least: int = 5) -> dict:
    """Fit on all ``ratings`` of users with ``least`` of them, none held back, and save the run.

    The folder can be read with ``load_run``; its record has counts but no quality. Returns the record.
    """
    spark = ratings.sparkSession
    rows = min_activity(ratings.select("user_id", "item_id", "rating"), least).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = rows.agg(F.countDistinct("user_id").alias("users"), F.countDistinct("item_id").alias("items"),
                          F.count(F.lit(1)).alias("train_rows"), F.avg("rating").alias("mean")).first().asDict()
        mean = counts.pop("mean")
        if mean is None:
            raise ValueError(f"no ratings to train on in {in_path}: no user has enough of them")
        indexed = index_ratings(rows)
        sinks.write_parquet(indexed.user_map, f"{run_dir}/user_map")
        sinks.write_parquet(indexed.item_map, f"{run_dir}/item_map")
        sinks.write_parquet(rows.select("user_id", F.col("item_id").alias("business_id")).distinct(),
                            f"{run_dir}/seen")
        fit_als(indexed.ratings.withColumn("rating", F.col("rating") - F.lit(mean)), params) \
            .write().save(f"{run_dir}/model")
    finally:
        rows.unpersist()
    record = {"ts": dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S"), "in_path": in_path,
              "run_dir": run_dir, "als_hparams": params.record(), "mean_rating": mean, "counts": counts}
    _write_record(spark, record, f"{run_dir}/metrics")
    return record


def _backtest_year(ratings: DataFrame, year: int, size: int, k: int, params: AlsParams) -> tuple:
    earlier = ratings.where(F.col("year") < F.lit(year)).drop("year")
    rows = min_activity(earlier, 5).persist(StorageLevel.MEMORY_AND_DISK)
    n_train, mean = rows.agg(F.count(F.lit(1)), F.avg("rating")).first()
    if not n_train:
        return year, 0, 0, size, None, None, 0.0, 0.0, 0.0
    indexed = index_ratings(rows)
    train = indexed.ratings.persist(StorageLevel.MEMORY_AND_DISK)
    test = (ratings.where(F.col("year") == F.lit(year)).drop("year")
            .join(indexed.user_map, "user_id").join(indexed.item_map, "item_id"))
    data = PreparedData(train, rows, indexed, train, test)
    model = fit_als(train.withColumn("rating", F.col("rating") - F.lit(mean)), params)
    q = evaluate_model(model, data, k, mean=mean)
    data.release()
    return (year, n_train, q["eval_rows"], size - q["eval_rows"], q["rmse"], q["baseline_rmse"],
            *[q[m] for m in RANKING_METRICS])


def evaluate_saved_model(spark: SparkSession, data_dir: str, saved_dir: str,
                         run_dir: str | None = None) -> DataFrame:
    """Reload an earlier run's model, then score, export and evaluate as a run does.

    Model, index maps and parameters come from ``saved_dir``, so users and items keep their
    factors however the ratings have changed since; those new since then have none.
    """
    ratings = training_ratings(read_table(spark, data_dir, "reviews"))
    record = run_training(spark, ratings, f"{data_dir}/reviews.parquet", run_dir=run_dir,
                          saved=load_run(spark, saved_dir))
    return _run_row(spark, record)


def train_als_movie_ratings(spark: SparkSession, data_dir: str, run_dir: str | None = None
                            ) -> DataFrame:
    """Training run on silver movie ratings; returns counts and test error vs. the baseline."""
    record = run_training(spark, silver_ratings(spark, data_dir),
                          f"{data_dir}/movie_ratings_raw.parquet", run_dir=run_dir,
                          write_recs=False)
    return _run_row(spark, record, with_ranking=False)


def als_fit_factors(spark: SparkSession, data_dir: str, params: AlsParams = AlsParams(),
                    model_dir: str | None = None) -> DataFrame:
    """Fit ALS on all current ratings of users with >= 5 ratings; ``(kind, id, features)``."""
    ratings = training_ratings(read_table(spark, data_dir, "reviews"))
    rows = min_activity(ratings, 5).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        indexed = index_ratings(rows)
        model = fit_als(indexed.ratings, params)
    finally:
        rows.unpersist()
    path = model_dir or f"{run_folder(spark, 'factor_model')}/model"
    model.write().save(path)
    users = user_vectors(model, indexed.user_map).select(F.lit("user").alias("kind"),
                                                         F.col("user_id").alias("id"), "features")
    items = item_vectors(model, indexed.item_map).select(F.lit("item").alias("kind"),
                                                         F.col("item_id").alias("id"), "features")
    return users.unionByName(items)


def als_hyperparameter_sweep(spark: SparkSession, data_dir: str, k: int = 10,
                             out_dir: str | None = None) -> DataFrame:
    """One model per grid cell ranked by NDCG then precision at k; leaderboard and best model.

    Every cell shares the same split, indices and evaluation plan; precision uses ``hits / k``, with k
    at most the number of businesses, as no list can be longer.
    """
    ratings = training_ratings(read_table(spark, data_dir, "reviews"))
    data = prepare_training_data(ratings)
    k = max(1, min(k, data.indexed.item_map.count()))
    root = out_dir or run_folder(spark, "sweep")
    rows, models = [], []
    try:
        for rank, reg in itertools.product(SWEEP_RANKS, SWEEP_REG_PARAMS):
            params = replace(AlsParams(), rank=rank, regParam=reg, maxIter=SWEEP_MAX_ITER,
                             nonnegative=True)
            model = fit_als(data.train, params)
            q = evaluate_model(model, data, k, precision="k")
            models.append(model)
            rows.append((rank, reg, SWEEP_MAX_ITER, q["precision_at_k"], q["recall_at_k"],
                         q["ndcg_at_k"]))
    finally:
        data.split.unpersist()
        data.rows.unpersist()
    # The first cell in grid order wins ties.
    best = max(range(len(rows)), key=lambda i: (rows[i][5], rows[i][3]))
    models[best].write().save(f"{root}/best_model")
    board = spark.createDataFrame(
        [row + (i == best,) for i, row in enumerate(rows)],
        "rank int, regParam double, maxIter int, precision_at_k double, recall_at_k double, "
        "ndcg_at_k double, best boolean")
    sinks.write_csv(board, f"{root}/leaderboard",
                    sort_by=[F.col("ndcg_at_k").desc(), F.col("precision_at_k").desc()],
                    single_file=True)
    return sinks.read_csv(spark, f"{root}/leaderboard", board.schema)
