"""DuckDB reference queries for the recommendation jobs that need no model fitting."""

from reviewrec.plans.shared_sql import (
    DISPLAY_TITLES,
    FACTOR_NEIGHBOURS,
    RATED,
    REQUESTED_USERS_FILTER,
    STORED_LISTS,
    TFIDF,
)

TERM_PROFILE_LISTS = f"""
WITH {RATED}, {TFIDF},
identified AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS repeats,
           count(DISTINCT item_id) OVER (PARTITION BY user_id) AS items
    FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL
),
user_terms AS (
    SELECT user_id, term, sum(weight / repeats / items) AS weight
    FROM identified JOIN weights USING (review_id) GROUP BY user_id, term
),
raters AS (SELECT user_id, avg(rating) AS rating FROM rated GROUP BY user_id),
coordinates AS (
    SELECT user_id, term, coalesce(weight, 0) AS x
    FROM (SELECT user_id, term FROM raters, vocabulary) LEFT JOIN user_terms USING (user_id, term)
    UNION ALL SELECT user_id, '', rating FROM raters
),
profiles AS MATERIALIZED (
    SELECT user_id, list(x - mean ORDER BY term) AS v
    FROM (SELECT *, avg(x) OVER (PARTITION BY user_id) AS mean FROM coordinates)
    GROUP BY user_id HAVING max(x) > min(x)
),
neighbours AS (
    SELECT a.user_id, b.user_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM (SELECT * FROM profiles WHERE {REQUESTED_USERS_FILTER}) a JOIN profiles b ON a.user_id <> b.user_id
    QUALIFY row_number() OVER (PARTITION BY a.user_id
                               ORDER BY round(similarity, 9) DESC, b.user_id) <= 30
),
candidates AS (
    SELECT n.user_id, item_id, 20 * similarity * rating AS confidence
    FROM neighbours n JOIN rated r ON n.neighbour_id = r.user_id
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY round(confidence, 9) DESC, item_id))::INT AS rank,
       item_id, confidence
FROM candidates WHERE confidence < 99 QUALIFY rank <= 30
"""

STORED_SCORE_LISTS = f"""
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS rank,
       item_id, 20 * score AS confidence
FROM stored_scores WHERE {REQUESTED_USERS_FILTER} AND item_id IS NOT NULL AND score IS NOT NULL
"""

STORED_FACTOR_LISTS = f"""
WITH {STORED_LISTS} SELECT user_id, rank, item_id, confidence FROM tensor_lists WHERE {REQUESTED_USERS_FILTER}
"""

NEIGHBOUR_CANDIDATES = f"""
WITH {RATED}, {FACTOR_NEIGHBOURS}
SELECT n.user_id, rank, neighbour_id, similarity, count(rating) AS candidates,
       avg(20 * similarity * rating) AS mean_confidence,
       max(20 * similarity * rating) AS best_confidence
FROM (SELECT * FROM neighbours WHERE {REQUESTED_USERS_FILTER}) n LEFT JOIN rated r ON neighbour_id = r.user_id
GROUP BY n.user_id, rank, neighbour_id, similarity
"""

BLENDED_STORED_LISTS = f"WITH {STORED_LISTS} SELECT * FROM stored_lists"

UNSEEN_ITEM_LISTS = f"""
WITH {STORED_LISTS}, {DISPLAY_TITLES},
best AS (
    SELECT * FROM (SELECT * FROM als_candidates UNION ALL SELECT * FROM tensor_candidates)
    ANTI JOIN reviews USING (user_id, item_id)
    WHERE {REQUESTED_USERS_FILTER}
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY round(confidence, 9) DESC, source) = 1
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id
                           ORDER BY round(confidence, 9) DESC, item_id))::INT AS rank,
       item_id, coalesce(title, item_id) AS title, source, confidence
FROM best LEFT JOIN titles USING (item_id) QUALIFY rank <= 30
"""
