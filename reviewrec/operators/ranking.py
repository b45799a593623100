"""Build ranked recommendation lists from neighbours and scores, and merge those lists.

Building a list reads ``neighbours`` several times, so materialize it to avoid repeating the search.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from reviewrec.functions.expressions import SCORE_SCALE, quantize_score, is_below
from reviewrec.operators import offers
from reviewrec.operators.blocks import MAX_STREAMED_BLOCKS
from reviewrec.operators.numbering import (
    top_rows,
    get_window_group_limit,
    with_row_numbers,
)
from reviewrec.operators.ratings import PAIR
from reviewrec.runtime import (
    materialize_and_count,
    prepare_lookup,
    prepare_lookup_with_metrics,
    parallelism,
)

DEFAULT_TOP_N = 30
CONFIDENCE_PER_STAR = 20
PROFILE_CONFIDENCE_CAP = 99

# Below this absolute similarity, different ratings may give confidences that compare as equal.
NEAR_ZERO_SIMILARITY = 1e-3
PAGE_ROWS = 32
PAGES_PER_RUN = 32
CANDIDATES_PER_TASK = 10_000_000
# Above this many user-neighbour pairs, the join produces too many candidates to sort.
MAX_JOIN_NEIGHBOURS = 100_000

# The slope is 1 if confidence increases with the rating, -1 if it decreases, and 0 if nearly flat.
_LIST_KEY = ["neighbour_id", "slope"]
_SLOPE_EXPR = (
    f"int(if(abs(similarity) < {NEAR_ZERO_SIMILARITY}, 0, signum(similarity))) AS slope"
)


def to_confidence(scores: DataFrame, below: float | None = None) -> DataFrame:
    """Replace ``score``, in stars, with an unclamped ``confidence``; drop incomplete rows."""
    valid = scores.dropna(subset=[*PAIR, "score"])
    with_confidence = valid.withColumn(
        "confidence", CONFIDENCE_PER_STAR * col("score")
    ).drop("score")
    return (
        with_confidence
        if below is None
        else with_confidence.filter(is_below("confidence", below))
    )


def top_items(
    candidates: DataFrame, n: int = DEFAULT_TOP_N, by: str = "confidence"
) -> DataFrame:
    """Return each user's top ``n`` rows as (user_id, rank, remaining columns)."""
    other_cols = [name for name in candidates.columns if name != "user_id"]
    tiebreakers = [
        name for name in ("item_id", "source", "neighbour_id") if name in other_cols
    ]
    ranked = top_rows(
        candidates, ["user_id"], [quantize_score(by).desc(), *tiebreakers], n
    )
    return ranked.select("user_id", "rank", *other_cols)


def rank_scores(scores: DataFrame) -> DataFrame:
    """Rank all complete rows by score, then item, as (user_id, rank, item_id, confidence)."""
    valid = scores.select(*PAIR, "score").dropna()
    ranked = with_row_numbers(valid, ["user_id"], [desc("score"), "item_id"], "rank")
    return to_confidence(
        ranked.select("user_id", col("rank").cast("int"), "item_id", "score")
    )


def union_with_source(by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's mapping key as a ``source`` column."""
    labelled = [
        df.withColumn("source", lit(source)) for source, df in by_source.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def blend_recommendations(by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union lists as (user_id, item_id, source, confidence), without weighting or deduplication."""
    combined = union_with_source(
        {source: df.select(*PAIR, "confidence") for source, df in by_source.items()}
    )
    return combined.select(*PAIR, "source", "confidence")


def deduplicate_items(candidates: DataFrame) -> DataFrame:
    """Keep the highest-confidence row per user and item, breaking ties by source."""
    other_cols = [name for name in candidates.columns if name not in PAIR]
    best = F.min(
        struct((-quantize_score("confidence")).alias("order"), *other_cols)
    ).alias("best")
    return (
        candidates.groupBy(PAIR)
        .agg(best)
        .select(*PAIR, *[f"best.{name}" for name in other_cols])
    )


def _key_by_neighbour(ratings: DataFrame) -> DataFrame:
    return ratings.select(col("user_id").alias("neighbour_id"), "item_id", "rating")


def _weight_by_similarity(joined: DataFrame) -> DataFrame:
    score = (col("similarity") * col("rating")).alias("score")
    return joined.select(*PAIR, "neighbour_id", "similarity", score)


def neighbour_candidates(neighbours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join neighbours to the items they rated, with ``score`` = similarity * rating."""
    return _weight_by_similarity(
        neighbours.join(_key_by_neighbour(ratings), "neighbour_id")
    )


def summarize_candidates(neighbours: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each neighbour's candidate count, mean confidence and maximum confidence."""
    rating_stats = (
        ratings.groupBy("user_id")
        .agg(count("*"), avg("rating"), F.min("rating"), F.max("rating"))
        .toDF("neighbour_id", "candidates", "avg", "min", "max")
    )
    per_star = CONFIDENCE_PER_STAR * col("similarity")
    return neighbours.join(prepare_lookup(rating_stats), "neighbour_id", "left").select(
        *neighbours.columns,
        zeroifnull("candidates").alias("candidates"),
        (per_star * col("avg")).alias("mean_confidence"),
        greatest(per_star * col("min"), per_star * col("max")).alias("best_confidence"),
    )


def _top_neighbour_ratings(
    ratings: DataFrame, required_depths: DataFrame, max_depth: int, below: float | None
) -> DataFrame:
    """Rank each neighbour's ratings, best first for its ``slope``, and keep the top ``depth``.

    If a rating may reach the confidence cap or the slope is zero, the order depends on the
    similarity. Those ratings get a non-null ``level`` and are ranked only among equal ratings.
    """
    rating = quantize_score("rating")
    rank_separately = col("slope") == 0
    if below is not None:
        max_confidence = expr(
            f"{CONFIDENCE_PER_STAR} * greatest(slope * strongest * rating, 0)"
        )
        rank_separately |= ~is_below(max_confidence, below - 1)
    neighbour_ratings = _key_by_neighbour(ratings).join(required_depths, "neighbour_id")
    with_level = neighbour_ratings.withColumn("level", when(rank_separately, rating))
    order = [(col("slope") * rating).desc(), "item_id"]

    def take_top(df: DataFrame, depth: int) -> DataFrame:
        return top_rows(df, [*_LIST_KEY, "level"], order, depth, after_join=True)

    # Only neighbours of users with very long histories exceed the limit and need the slower path.
    fast_path_depth = min(max_depth, get_window_group_limit(ratings))
    ranked = take_top(
        with_level.filter(col("depth") <= fast_path_depth), fast_path_depth
    )
    if max_depth > fast_path_depth:
        ranked = ranked.union(
            take_top(with_level.filter(col("depth") > fast_path_depth), max_depth)
        )
    page_expr = f"(rank - 1) div {PAGE_ROWS} AS page"
    return ranked.filter("rank <= depth").selectExpr(
        "* EXCEPT (depth, strongest)", page_expr
    )


def _build_page_requests(
    neighbours: DataFrame, num_partitions: int, max_depth: int
) -> DataFrame:
    """Return one row per neighbour and page, with the user's score ``floor``, evenly partitioned."""
    floor_expr = "max(similarity * last_rating) OVER (PARTITION BY user_id) AS floor"
    with_floor = neighbours.repartition(num_partitions, "user_id").selectExpr(
        "*", floor_expr
    )
    if max_depth <= PAGE_ROWS:
        return with_floor.withColumn("page", lit(0))
    # Long histories need many pages. To avoid skew, repartition page ranges before exploding them.
    last_page = f"(depth - 1) div {PAGE_ROWS}"
    return (
        with_floor.selectExpr(
            "*", f"explode(sequence(0, {last_page}, {PAGES_PER_RUN})) AS run"
        )
        .repartition(num_partitions, "user_id", "neighbour_id", "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {PAGES_PER_RUN - 1}, {last_page}))) AS page",
        )
    )


def _top_neighbour_candidates(
    neighbours: DataFrame, ratings: DataFrame, below: float | None = None
) -> DataFrame:
    """Return the `neighbour_candidates` that can rank in a user's top ``depth`` (a column).

    Prolific users tend to be neighbours of most users, so a plain join would replicate all their
    ratings for each user. Instead, only each neighbour's top ``depth`` ratings are fetched, in
    pages. The last of these also gives a lower bound on the score, which prunes the other
    neighbours' items.
    """
    neighbours = neighbours.selectExpr(
        "user_id", "neighbour_id", "similarity", "depth", _SLOPE_EXPR
    )
    required_depths, depth_stats = prepare_lookup_with_metrics(
        neighbours.groupBy(_LIST_KEY)
        .agg(F.max(F.abs("similarity")), F.max("depth"), F.min("depth"), F.sum("depth"))
        .toDF(*_LIST_KEY, "strongest", "depth", "least", "total"),
        least=F.min("least"),
        most=F.max("depth"),
        total=F.sum("total"),
    )
    required_depths = required_depths.drop("least", "total")
    # Size partitions by the join's output rows; adaptive query execution only sees the input size.
    num_partitions = max(
        parallelism(ratings.sparkSession),
        (depth_stats["total"] or 0) // CANDIDATES_PER_TASK,
    )
    top_ratings = prepare_lookup(
        _top_neighbour_ratings(
            ratings, required_depths, depth_stats["most"] or 1, below
        )
    )
    cutoffs = top_ratings.filter(
        f"level IS NULL AND rank >= {depth_stats['least'] or 1}"
    ).selectExpr(*_LIST_KEY, "rank AS depth", "rating AS last_rating")
    with_cutoff = neighbours.join(cutoffs, [*_LIST_KEY, "depth"], "left")
    return _weight_by_similarity(
        _build_page_requests(with_cutoff, num_partitions, depth_stats["most"] or 1)
        .join(top_ratings, [*_LIST_KEY, "page"])
        .filter("rank <= depth")
        .filter(f"floor IS NULL OR similarity * rating > floor - {2 / SCORE_SCALE}")
    )


def _recommend_blockwise(
    neighbours: DataFrame,
    pair_count: int,
    ratings: DataFrame,
    n: int,
    below: float | None,
) -> DataFrame | None:
    """Build recommendations block by block using `offers`.

    Return None if there are too many top ratings for every task to read.
    """
    neighbours = neighbours.selectExpr(
        "user_id", "neighbour_id", "similarity", _SLOPE_EXPR
    )
    max_similarities = neighbours.groupBy(_LIST_KEY).agg(
        F.max(F.abs("similarity")).alias("strongest")
    )
    top_ratings = _top_neighbour_ratings(
        ratings, prepare_lookup(max_similarities.withColumn("depth", lit(n))), n, below
    )
    top_ratings, rating_count = materialize_and_count(
        top_ratings.select(*_LIST_KEY, "item_id", "rating")
    )
    if rating_count > MAX_STREAMED_BLOCKS * offers.BLOCK_OFFERS:
        return None
    return offers.best_offers(
        neighbours, pair_count, top_ratings, rating_count, n, CONFIDENCE_PER_STAR, below
    )


def recommend_from_neighbours(
    neighbours: DataFrame,
    ratings: DataFrame,
    n: int = DEFAULT_TOP_N,
    below: float | None = None,
) -> DataFrame:
    """Return each user's top ``n`` `neighbour_candidates`, without deduplicating items.

    If given, ``below`` is an exclusive upper bound on the confidence.
    """
    if (pair_count := neighbours.count()) > MAX_JOIN_NEIGHBOURS:
        recommendations = _recommend_blockwise(
            neighbours, pair_count, ratings, n, below
        )
        if recommendations is not None:
            return recommendations
    candidates = _top_neighbour_candidates(
        neighbours.withColumn("depth", lit(n)), ratings, below
    )
    return top_items(to_confidence(candidates, below), n)


def unseen_candidates(
    neighbours: DataFrame, ratings: DataFrame, seen: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return enough (user_id, item_id, score) candidates for each user's top ``n`` unseen items.

    Each item appears once per user, with its highest score. ``seen`` must contain distinct pairs.
    A user who has seen s items needs only the top n + s from each neighbour.
    """
    seen_counts = prepare_lookup(seen.groupBy("user_id").agg(count("*").alias("seen")))
    with_depth = neighbours.join(seen_counts, "user_id", "left").withColumn(
        "depth", n + coalesce("seen", lit(0))
    )
    return (
        _top_neighbour_candidates(with_depth, ratings)
        .groupBy(PAIR)
        .agg(F.max("score").alias("score"))
        .join(seen, PAIR, "left_anti")
    )


def predict_from_neighbours(
    neighbours: DataFrame, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the ``pairs`` rated by a neighbour, with ``score`` = mean(similarity * rating)."""
    similarities = prepare_lookup(
        neighbours.select("user_id", "neighbour_id", "similarity")
    )
    neighbour_ratings = _key_by_neighbour(ratings).withColumnRenamed(
        "rating", "their_rating"
    )
    return (
        pairs.join(similarities, "user_id")
        .join(neighbour_ratings, ["neighbour_id", "item_id"])
        .groupBy(pairs.columns)
        .agg(avg(col("similarity") * col("their_rating")).alias("score"))
    )
