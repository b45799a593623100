"""DuckDB reference queries for the preparation jobs."""

from reviewrec.plans.shared_sql import DICTIONARIES, SPLIT

PAIR_RATINGS = """
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS review_count
FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""

PAIR_MEANS = """
SELECT user_id, item_id, avg(rating) AS rating, avg(helpful_votes) AS helpful_votes,
       avg(total_votes) AS total_votes
FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""

USER_NAMES = """
SELECT user_id, user_name, review_id AS first_review_id
FROM reviews WHERE user_id IS NOT NULL
QUALIFY review_id = min(review_id) OVER (PARTITION BY user_id)
"""

SPLIT_RATINGS = f"WITH {SPLIT} SELECT * FROM parts"

FIRST_REVIEWS = """
SELECT review_id, place::INT AS position,
       CASE WHEN place <= 1000 THEN 1000 WHEN place <= 10000 THEN 10000 ELSE 100000 END AS prefix,
       user_id, item_id, rating
FROM (SELECT *, row_number() OVER (ORDER BY review_id) AS place FROM reviews)
WHERE place <= 100000
"""

ID_DICTIONARIES = f"WITH {DICTIONARIES} SELECT * FROM dictionaries"

ENCODED_RATINGS = f"""
WITH {DICTIONARIES}
SELECT u.idx AS user_idx, i.idx AS item_idx, rating
FROM pairs
JOIN dictionaries u ON u.kind = 'user' AND u.id = user_id
JOIN dictionaries i ON i.kind = 'item' AND i.id = item_id
"""

EXPORTED_REVIEWS = """
SELECT row_number() OVER (ORDER BY reviews.review_id) AS review_id,
       user_id, user_name, item_id, rating, summary, review_text
FROM reviews
"""

REVIEW_AUDIT = r"""
WITH flags AS (
    SELECT user_id IS NULL AS null_user, item_id IS NULL AS null_item,
           rating IS NULL AS null_rating,
           rating < 1 OR rating > 5 AS rating_range,
           NOT regexp_matches(coalesce(summary, ''), '[\p{L}\p{N}]') AS no_summary,
           NOT regexp_matches(coalesce(review_text, ''), '[\p{L}\p{N}]') AS no_text,
           user_id IS NOT NULL AND item_id IS NOT NULL
               AND review_id > min(review_id) OVER (PARTITION BY user_id, item_id) AS repeated_pair,
           review_id > min(review_id) OVER (
               PARTITION BY user_id, user_name, item_id, rating, summary, review_text,
                            helpful_votes, total_votes, reviewed_at) AS resubmitted,
           item_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM product_metadata m WHERE m.item_id = reviews.item_id) AS unlisted_item
    FROM reviews
),
counts AS (SELECT count(nullif(COLUMNS(*), false)) FROM flags)
SELECT problem, flagged, (SELECT count(*) FROM reviews) AS total
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME problem VALUE flagged)
"""
