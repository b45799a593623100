"""DuckDB reference queries for the evaluations that need no fitted model."""

from reviewrec.plans.shared_sql import FACTOR_NEIGHBOURS, RATED, SPLIT

_WITH_MEANS = f"""{SPLIT},
with_means AS (
    SELECT *, (SELECT avg(rating) FROM train) AS overall_mean,
           (SELECT avg(t.rating) FROM train t WHERE t.user_id = h.user_id) AS user_mean,
           (SELECT avg(t.rating) FROM train t WHERE t.item_id = h.item_id) AS item_mean
    FROM heldout h
)"""

_NEIGHBOUR_SCORES = f"""{SPLIT}, {FACTOR_NEIGHBOURS},
neighbour_scores AS (
    SELECT n.user_id, t.item_id, avg(similarity * rating) AS mean, max(similarity * rating) AS best
    FROM neighbours n JOIN train t ON n.neighbour_id = t.user_id
    GROUP BY n.user_id, t.item_id
)"""

STORED_SCORES_RMSE = f"""
WITH {RATED}
SELECT count(*) AS score_rows, count(rating) AS labelled_rows,
       sqrt(avg(pow(score - rating, 2))) AS rmse
FROM stored_scores LEFT JOIN rated USING (user_id, item_id)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND score IS NOT NULL
"""

HOLDOUT_COLD_START = f"""
WITH {_WITH_MEANS}
SELECT CASE WHEN user_mean IS NULL AND item_mean IS NULL THEN 'cold_both'
            WHEN user_mean IS NULL THEN 'cold_user'
            WHEN item_mean IS NULL THEN 'cold_item' ELSE 'warm' END AS status,
       count(*) AS pairs, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items,
       count(*) / (SELECT count(*) FROM heldout) AS share
FROM with_means GROUP BY status
"""

BASELINE_HOLDOUT_RMSE = f"""
WITH {_WITH_MEANS}
SELECT unnest(['constant', 'user_mean', 'item_mean']) AS predictor, count(*) AS scored_pairs,
       unnest([sqrt(avg(pow(rating - overall_mean, 2))), sqrt(avg(pow(rating - user_mean, 2))),
               sqrt(avg(pow(rating - item_mean, 2)))]) AS rmse
FROM with_means WHERE user_mean IS NOT NULL AND item_mean IS NOT NULL
"""

NEIGHBOUR_HOLDOUT_RMSE = f"""
WITH {_NEIGHBOUR_SCORES}
SELECT count(*) AS heldout_pairs, count(mean) AS scored_pairs,
       sqrt(avg(pow(mean - rating, 2))) AS rmse
FROM heldout LEFT JOIN neighbour_scores USING (user_id, item_id)
"""

NEIGHBOUR_RANKING_QUALITY = f"""
WITH {_NEIGHBOUR_SCORES},
lists AS (
    SELECT user_id, item_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(best, 9) DESC, item_id) AS place
    FROM neighbour_scores ANTI JOIN train USING (user_id, item_id)
    QUALIFY place <= 30
),
totals AS (
    SELECT user_id, count(*) AS liked, count(place) AS hits,
           coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM heldout LEFT JOIN lists USING (user_id, item_id)
    WHERE round(rating, 9) >= 4 AND user_id IN (SELECT user_id FROM neighbours)
    GROUP BY user_id
)
SELECT user_id, liked, hits, hits / 30 AS "precision", hits / liked AS recall,
       gain / list_sum(list_transform(range(least(liked, 30)), lambda n: 1 / log2(n + 2))) AS ndcg
FROM totals
"""
