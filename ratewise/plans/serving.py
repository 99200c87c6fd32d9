"""Serving jobs on a frozen bundle: batch, cohort and one-user recommendations.

All of them share one candidate plan: scorable users x scorable items by dot product, seen
pairs excluded exactly, total order (score desc, item id desc), top-k per user.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions import categories_array, dot_product
from ratewise.operators.ranking import (blend_popularity, exclude_pairs, nest_recommendations,
                                        rec_order, renumber, top_k_per_group)
from ratewise.operators.scoring import top_k_by_dot_product
from ratewise.operators.variety import varied_top_k
from ratewise.operators import popularity as pop_ops
from ratewise.operators import sinks
from ratewise.plans.ratings import POSITIVE_THRESHOLD
from ratewise.session import checkpoint_root, run_folder
from ratewise.sources.bundle import Bundle, load_bundle
from ratewise.sources.cohort import clean_user_list
from ratewise.sources.reviews import current_ratings, seen_items, training_ratings
from ratewise.sources.tables import read_optional_table, read_table

REC_SCHEMA = "user_id string, rank int, item_id string, score double"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[Bundle, DataFrame]:
    return load_bundle(spark, data_dir), read_table(spark, data_dir, "reviews")


def unseen_recommendations(bundle: Bundle, reviews: DataFrame, k: int = 10) -> DataFrame:
    """Top-k unseen items for every scorable user: ``(user_id, rank, item_id, score)``."""
    return top_k_by_dot_product(bundle.users(), bundle.items(), k, exclude=seen_items(reviews))


def batch_score_all_users(spark: SparkSession, data_dir: str, k: int = 10,
                          out_dir: str | None = None, fmt: str = "csv") -> DataFrame:
    """Top-k unseen recommendations for every bundle user, written as flat rows.

    ``fmt='csv'`` writes a header and sorts by user then rank; ``fmt='json'`` writes JSON lines.
    The result is read back from the written files, so the plan runs once.
    """
    bundle, reviews = _inputs(spark, data_dir)
    recs = unseen_recommendations(bundle, reviews, k)
    table = out_dir or run_folder(spark, "batch_recommendations")
    if fmt == "json":
        path = sinks.write_version(recs, table, "json")
        return spark.read.schema(REC_SCHEMA).json(path)
    path = sinks.write_version(recs, table, "csv", sort_by=["user_id", "rank"])
    return sinks.read_csv(spark, path, REC_SCHEMA)


def top_k_dot_product(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """All-user top-k over the whole catalogue, without excluding anything."""
    bundle = load_bundle(spark, data_dir)
    return top_k_by_dot_product(bundle.users(), bundle.items(), k)


# Columns that may hold a display name, in order of preference.
NAME_COLUMNS = ("name", "business_name", "title", "item_name")


def item_names(metadata: DataFrame, id_col: str = "business_id") -> DataFrame:
    """``(item_id, name)`` from the first name-like columns present (null when none)."""
    present = [F.col(c).cast("string") for c in NAME_COLUMNS if c in metadata.columns]
    name = F.coalesce(*present) if present else F.lit(None).cast("string")
    return metadata.select(F.col(id_col).alias("item_id"), name.alias("name"))


def attach_item_names(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k unseen recommendations with the business display name (null when unknown)."""
    bundle, reviews = _inputs(spark, data_dir)
    names = item_names(read_table(spark, data_dir, "businesses"))
    recs = unseen_recommendations(bundle, reviews, k)
    return recs.join(names, "item_id", "left").select("user_id", "rank", "item_id", "score", "name")


def exclude_seen_after_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Model top-k first, seen items dropped afterwards; ``model_rank`` keeps the model order.

    Users can keep fewer than k rows, or none. ``rank`` renumbers the kept rows.
    """
    bundle, reviews = _inputs(spark, data_dir)
    top = (top_k_by_dot_product(bundle.users(), bundle.items(), k)
           .withColumnRenamed("rank", "model_rank"))
    kept = exclude_pairs(top, seen_items(reviews))
    return (renumber(kept, [F.col("model_rank").asc()])
            .select("user_id", "model_rank", "rank", "item_id", "score"))


def cold_user_fallback(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every rated user gets k items: model recommendations if scorable, else popular ones."""
    bundle, reviews = _inputs(spark, data_dir)
    ratings = current_ratings(reviews)
    rated = ratings.select("user_id").distinct()
    seen = seen_items(reviews)
    scorable = bundle.users().join(rated, "user_id", "left_semi")
    model = (top_k_by_dot_product(scorable, bundle.items(), k, exclude=seen)
             .withColumn("source", F.lit("model")))
    cold = rated.join(bundle.users().select("user_id"), "user_id", "left_anti")
    popular = (pop_ops.popular_unseen(cold, pop_ops.item_popularity(ratings), seen, k)
               .withColumn("source", F.lit("popular")))
    return model.unionByName(popular)


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses").withColumnRenamed("business_id", "item_id")


def _item_filter(items: DataFrame, metadata: DataFrame, city: str | None,
                 categories: list[str] | None) -> DataFrame:
    """Keep catalogue items whose metadata passes the city and keyword tests.

    Items without metadata fail both tests. City compares the lower-cased city with the
    trimmed, lower-cased parameter; keywords match any parsed category.
    """
    if city is None and not categories:
        return items
    meta = metadata
    if city is not None:
        if "city" not in meta.columns:
            raise ValueError("city filter needs a 'city' column in the item metadata")
        meta = meta.where(F.lower(F.col("city")) == F.lit(city.strip().lower()))
    if categories:
        if "categories" not in meta.columns:
            raise ValueError("category filter needs a 'categories' column in the item metadata")
        wanted = [c.strip().lower() for c in categories if c.strip()]
        if wanted:
            meta = meta.where(F.arrays_overlap(categories_array("categories"),
                                               F.array(*[F.lit(w) for w in wanted])))
    return items.join(meta.select("item_id"), "item_id", "left_semi")


def filtered_recommendations(bundle: Bundle, reviews: DataFrame, metadata: DataFrame,
                             k: int = 10, min_score: float | None = None,
                             city: str | None = None,
                             categories: list[str] | None = None) -> DataFrame:
    """Top-k unseen items per user among items passing the city/keyword/score filters.

    Item filters are applied to the catalogue before scoring. The score floor is applied to
    the ranked list: the best k items at or above the floor are exactly the items of the plain
    top-k that are at or above it, so ranks stay gapless.
    """
    return best_matching(bundle, seen_items(reviews), metadata, k, min_score, city, categories)


def best_matching(bundle: Bundle, seen: DataFrame, metadata: DataFrame, k: int,
                  min_score: float | None, city: str | None, categories: list[str] | None
                  ) -> DataFrame:
    """``filtered_recommendations`` for given seen pairs ``(user_id, item_id)``."""
    items = _item_filter(bundle.items(), metadata, city, categories)
    recs = top_k_by_dot_product(bundle.users(), items, k, exclude=seen)
    if min_score is not None:
        recs = recs.where(F.col("score") >= F.lit(float(min_score)))
    return recs


def filtered_recs(spark: SparkSession, data_dir: str, k: int = 10, min_score: float = 0.0,
                  city: str = "Port Alder", categories: tuple[str, ...] = ("pizza", "thai")
                  ) -> DataFrame:
    """Recommendations restricted by a score floor, a city and category keywords."""
    bundle, reviews = _inputs(spark, data_dir)
    return filtered_recommendations(bundle, reviews, _metadata(spark, data_dir), k,
                                    min_score, city, list(categories))


def enriched_batch_export(spark: SparkSession, data_dir: str, k: int = 10,
                          min_score: float | None = None, city: str | None = None,
                          categories: list[str] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Recommendations with name, city and pipe-joined categories, written as CSV.

    Item metadata is optional: without the businesses table the export has only the
    recommendation columns (and city or category filters fail with a clear error). Export
    columns otherwise follow the metadata: name, city and categories only when present.
    """
    bundle, reviews = _inputs(spark, data_dir)
    meta = read_optional_table(spark, data_dir, "businesses")
    if meta is None:
        if city is not None or categories:
            raise ValueError("city and category filters need the businesses table")
        meta = spark.createDataFrame([], "item_id string")
    else:
        meta = meta.withColumnRenamed("business_id", "item_id")
    recs = filtered_recommendations(bundle, reviews, meta, k, min_score, city, categories)
    out = describe(recs, meta)
    path = sinks.write_version(out, out_dir or run_folder(spark, "enriched_recommendations"),
                               "csv", sort_by=["user_id", "rank"])
    return sinks.read_csv(spark, path, out.schema)


def describe(recs: DataFrame, meta: DataFrame) -> DataFrame:
    """Recommendations with those of name, city and pipe-joined categories that ``meta`` has."""
    extra = []
    if "name" in meta.columns:
        extra.append(F.col("name"))
    if "city" in meta.columns:
        extra.append(F.col("city"))
    if "categories" in meta.columns:
        extra.append(F.array_join(categories_array("categories"), "|").alias("categories"))
    meta_cols = meta.select("item_id", *extra)
    out = (recs.join(meta_cols, "item_id", "left")
           .select("user_id", F.col("item_id").alias("business_id"),
                   F.col("score").alias("pred"), "rank",
                   *[c for c in ("name", "city", "categories") if c in meta_cols.columns]))
    if "categories" in out.columns:
        out = out.withColumn("categories", F.coalesce(F.col("categories"), F.lit("")))
    return out


def nested_recs_json(spark: SparkSession, data_dir: str, k: int = 10,
                     out_dir: str | None = None) -> DataFrame:
    """One JSON object per user: ``{user_id, recommendations: [{business_id, pred}, ...]}``.

    The list is sorted by rank before it is written (each list holds at most k entries).
    """
    bundle, reviews = _inputs(spark, data_dir)
    recs = unseen_recommendations(bundle, reviews, k)
    nested = nest_recommendations(recs)
    path = sinks.write_version(nested, out_dir or run_folder(spark, "nested_recommendations"),
                               "json")
    return spark.read.schema(nested.schema).json(path)


def pair_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reviewed (user, business) pair with the bundle, flagging unscorable pairs."""
    bundle, reviews = _inputs(spark, data_dir)
    pairs = seen_items(reviews)
    users = bundle.users().withColumnRenamed("features", "_uf")
    items = bundle.items().withColumnRenamed("features", "_if")
    scored = (pairs.join(users, "user_id", "left").join(items, "item_id", "left")
              .select("user_id", "item_id",
                      F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(),
                             dot_product("_uf", "_if")).alias("score"),
                      F.when(F.col("_uf").isNull(), F.lit("unknown_user"))
                      .when(F.col("_if").isNull(), F.lit("unknown_item"))
                      .otherwise(F.lit("ok")).alias("status")))
    return scored


def popularity_blend(spark: SparkSession, data_dir: str, alpha: float = 0.05,
                     n_candidates: int = 10, k: int = 10) -> DataFrame:
    """Re-rank the model's best unseen candidates by ``score + alpha * ln(1 + cnt)``."""
    bundle, reviews = _inputs(spark, data_dir)
    cands = top_k_by_dot_product(bundle.users(), bundle.items(), n_candidates,
                                 exclude=seen_items(reviews)).drop("rank")
    blended = blend_popularity(cands, pop_ops.item_popularity(current_ratings(reviews)), alpha)
    return (top_k_per_group(blended, k, order=rec_order("final_score"))
            .select("user_id", "rank", "item_id", "score", "final_score"))


def serve_cohort_recs(spark: SparkSession, data_dir: str, k: int = 10,
                      cohort_table: str = "user_cohort") -> DataFrame:
    """Top-k unseen items for each cohort user, or one status row when it cannot be served.

    Status: ``ok`` (recommendation rows), ``unknown_user`` (not in the user map),
    ``no_factor`` (mapped but without a factor row), ``no_recs`` (every item seen).
    """
    bundle, reviews = _inputs(spark, data_dir)
    return cohort_recommendations(bundle, seen_items(reviews),
                                  clean_user_list(read_table(spark, data_dir, cohort_table)), k)


def cohort_recommendations(bundle: Bundle, seen: DataFrame, cohort: DataFrame, k: int) -> DataFrame:
    """Top-k unseen items or one status row for each user of ``cohort`` (distinct ``user_id``)."""
    scorable = bundle.users().join(cohort, "user_id", "left_semi")
    recs = top_k_by_dot_product(scorable, bundle.items(), k, exclude=seen, few_users=True)
    served = recs.select("user_id").distinct().withColumn("_served", F.lit(True))
    mapped = bundle.user_map.select("user_id").distinct().withColumn("_mapped", F.lit(True))
    factored = bundle.users().select("user_id").distinct().withColumn("_factor", F.lit(True))
    status = (cohort.join(mapped, "user_id", "left").join(factored, "user_id", "left")
              .join(served, "user_id", "left")
              .where(F.col("_served").isNull())
              .select("user_id",
                      F.lit(None).cast("int").alias("rank"),
                      F.lit(None).cast("string").alias("item_id"),
                      F.lit(None).cast("double").alias("score"),
                      F.when(F.col("_mapped").isNull(), F.lit("unknown_user"))
                      .when(F.col("_factor").isNull(), F.lit("no_factor"))
                      .otherwise(F.lit("no_recs")).alias("status")))
    return recs.withColumn("status", F.lit("ok")).unionByName(status)


def default_user(bundle: Bundle) -> str | None:
    """The user id mapped to index 0, used when no user is given."""
    row = bundle.user_map.where(F.col("user_idx") == F.lit(0)).orderBy("user_id").first()
    return None if row is None else row["user_id"]


def recommend_for_user(bundle: Bundle, reviews: DataFrame, user: str, k: int = 10) -> DataFrame:
    """Top-k unseen items for one user with a printable line per item.

    An unknown or unscorable user gives zero rows.
    """
    return with_lines(user_recommendations(bundle, seen_items(reviews), user, k))


def user_recommendations(bundle: Bundle, seen: DataFrame, user: str, k: int) -> DataFrame:
    """Top-k items for one user that are not among its ``seen`` pairs."""
    named = F.col("user_id") == F.lit(user)
    return top_k_by_dot_product(bundle.users().where(named), bundle.items(), k,
                                exclude=seen.where(named), few_users=True)


def with_lines(recs: DataFrame) -> DataFrame:
    """Recommendations with a printable ``line``."""
    return recs.withColumn("line", F.format_string("%2d. %s  (score=%.4f)", "rank", "item_id",
                                                   "score"))


def serve_one_user(spark: SparkSession, data_dir: str, user: str | None = None,
                   k: int = 10) -> DataFrame:
    """Top-k recommendations for one user (default: the user at index 0)."""
    bundle, reviews = _inputs(spark, data_dir)
    user = user if user is not None else default_user(bundle)
    if user is None:
        return spark.createDataFrame([], REC_SCHEMA + ", line string")
    return recommend_for_user(bundle, reviews, user, k)


def write_user_document(recs: DataFrame, user: str, k: int, path: str,
                        fmt: str = "json") -> str:
    """Write one user's list as ``{user_id, k, items: [{item_id, score}]}`` JSON, as CSV, or as
    the printable lines (``fmt='text'``).

    CSV scores carry 6 decimals. An empty list is written as a message record, not an error.
    """
    spark = recs.sparkSession
    if fmt == "text":
        lines = recs.orderBy("rank").select(F.col("line").alias("value"))
        if lines.isEmpty():
            lines = spark.createDataFrame([(f"no recommendations for user {user!r}",)],
                                          "value string")
        return sinks.write_text(lines, path)
    if fmt == "csv":
        out = recs.select("user_id", "rank", "item_id",
                          F.format_string("%.6f", "score").alias("score"))
        sinks.write_csv(out, path, sort_by=["rank"], single_file=True)
        return path
    items = (recs.groupBy("user_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))).alias("_r")))
    doc = items.select(F.to_json(F.struct(
        F.col("user_id"), F.lit(int(k)).alias("k"),
        F.transform("_r", lambda r: F.struct(r["item_id"].alias("item_id"),
                                             r["score"].alias("score"))).alias("items"))
    ).alias("value"))
    if doc.isEmpty():
        message = {"user_id": user, "k": int(k), "items": [],
                   "msg": "user not found or has no recommendations"}
        doc = spark.createDataFrame([(json.dumps(message),)], "value string")
    return sinks.write_text(doc, path)


def similar_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every business of the bundle the ``k`` others whose factors point most nearly the same way.

    Similarity is the cosine, rounded to 6 decimals before ranking; vectors of zeros have none.
    """
    items = load_bundle(spark, data_dir).items()
    length = F.sqrt(dot_product("features", "features"))
    units = (items.withColumn("_len", length).where(F.col("_len") > F.lit(0.0))
             .select("item_id", F.transform("features", lambda x: x.cast("double") / F.col("_len"))
                     .alias("features")))
    itself = units.select(F.col("item_id").alias("user_id"), "item_id")
    near = top_k_by_dot_product(units.withColumnRenamed("item_id", "user_id"), units, k,
                                exclude=itself, decimals=6)
    names = item_names(read_table(spark, data_dir, "businesses"))
    return near.join(names, "item_id", "left").select(
        F.col("user_id").alias("business_id"), "rank", F.col("item_id").alias("similar_id"),
        F.col("score").alias("similarity"), F.col("name").alias("similar_name"))


def cohort_recs_with_fallback(spark: SparkSession, data_dir: str, k: int = 10,
                              cohort_table: str = "user_cohort") -> DataFrame:
    """Top-k for every cohort user: model recommendations when the bundle can score the user,
    otherwise the k most-rated businesses the user has not reviewed (``source`` tells which)."""
    bundle, reviews = _inputs(spark, data_dir)
    cohort = clean_user_list(read_table(spark, data_dir, cohort_table))
    seen = seen_items(reviews)
    scorable = bundle.users().join(cohort, "user_id", "left_semi")
    model = (top_k_by_dot_product(scorable, bundle.items(), k, exclude=seen, few_users=True)
             .withColumn("source", F.lit("model")))
    cold = cohort.join(bundle.users().select("user_id"), "user_id", "left_anti")
    popularity = pop_ops.item_popularity(current_ratings(reviews))
    popular = (pop_ops.popular_unseen(cold, popularity, seen, k)
               .withColumn("source", F.lit("popular")))
    return model.unionByName(popular)


def varied_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top-k unseen businesses per user in which each pick weighs its score against its likeness to
    earlier picks, by category."""
    bundle, reviews = _inputs(spark, data_dir)
    kinds = read_table(spark, data_dir, "businesses").select(
        F.col("business_id").alias("item_id"), categories_array("categories").alias("keywords"))
    return varied_top_k(bundle.users(), bundle.items().join(kinds, "item_id", "left"), k, seen_items(reviews))


def explained_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The batch recommendations, each with the liked business most similar to it as its reason.

    Similarity is the cosine of the two businesses' factors, rounded to 6 decimals. Recommendations of
    users who like no business of the bundle stay without a reason.
    """
    checkpoint_root(spark)
    bundle, reviews = _inputs(spark, data_dir)
    items = bundle.items()
    recs = unseen_recommendations(bundle, reviews, k).checkpoint()
    length = F.sqrt(dot_product("features", "features"))
    units = (items.withColumn("_length", length).where(F.col("_length") > 0)
             .select("item_id", "features", "_length").checkpoint())

    def vectors(pairs: DataFrame, prefix: str) -> DataFrame:
        return pairs.join(units.select(F.col("item_id"), F.struct("features", "_length").alias(prefix)), "item_id")

    liked = (training_ratings(reviews).where(F.col("rating") >= POSITIVE_THRESHOLD)
             .select("user_id", "item_id").distinct())
    reasons = vectors(liked, "_liked").withColumnRenamed("item_id", "reason_id")
    cosine = F.round(dot_product("_item.features", "_liked.features")
                     / (F.col("_item._length") * F.col("_liked._length")), 6)
    best = (vectors(recs.select("user_id", "item_id"), "_item").join(reasons, "user_id")
            .groupBy("user_id", "item_id").agg(F.max(F.struct(cosine.alias("similarity"), "reason_id")).alias("_why")))
    names = item_names(read_table(spark, data_dir, "businesses"))
    return (recs.join(best, ["user_id", "item_id"], "left")
            .select("user_id", "rank", "item_id", "score", "_why.reason_id", "_why.similarity")
            .join(names.withColumnRenamed("name", "item_name"), "item_id", "left")
            .join(names.select(F.col("item_id").alias("reason_id"), F.col("name").alias("reason_name")),
                  "reason_id", "left")
            .select("user_id", "rank", "item_id", "item_name", "score", "reason_id", "reason_name", "similarity"))
