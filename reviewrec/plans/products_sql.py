"""DuckDB reference queries for the exact product reports."""

from reviewrec.plans.shared_sql import (
    DISPLAY_TITLES,
    RATED,
    SENTIMENT,
    STORED_LISTS,
    TFIDF,
)

_USED_ITEMS = """used AS (
    SELECT item_id FROM (SELECT item_id FROM reviews UNION SELECT item_id FROM stored_scores)
    WHERE item_id IS NOT NULL
)"""

ITEM_TITLES = f"""
WITH {_USED_ITEMS}
SELECT u.item_id, CASE WHEN m.item_id IS NULL THEN u.item_id ELSE nullif(title, '') END AS title,
       m.item_id IS NOT NULL AS matched
FROM used u LEFT JOIN product_metadata m ON u.item_id = m.item_id AND m.item_id <> ''
"""

ITEM_REVIEW_SUMMARY = f"""
WITH {SENTIMENT}, {DISPLAY_TITLES},
pairs AS (
    SELECT item_id, count(*) AS written,
           avg(rating) AS r, avg(polarity) AS p, avg(subjectivity) AS s
    FROM scored WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
)
SELECT item_id, coalesce(min(title), item_id) AS title, sum(written)::BIGINT AS review_count,
       count(*) AS reviewers, avg(r) AS rating, avg(p) AS polarity, avg(s) AS subjectivity
FROM pairs LEFT JOIN titles USING (item_id)
GROUP BY item_id
"""

ITEM_TOP_TERMS = f"""
WITH {TFIDF},
sized AS (SELECT review_id, item_id, count(*) OVER (PARTITION BY item_id) AS volume FROM reviews),
means AS (
    SELECT item_id, term, sum(weight) / min(volume) AS weight
    FROM weights JOIN sized USING (review_id) WHERE item_id IS NOT NULL
    GROUP BY item_id, term
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY round(weight, 9) DESC, term))::INT AS rank,
       term, weight
FROM means QUALIFY rank <= 10
"""

ITEM_EXPOSURE = f"""
WITH {STORED_LISTS}, {_USED_ITEMS}
SELECT used.item_id, count(rank) AS slots, count(*) FILTER (source = 'als') AS als_slots,
       count(*) FILTER (source = 'tensor') AS tensor_slots, count(DISTINCT user_id) AS users,
       min(rank) AS best_rank,
       (SELECT count(DISTINCT r.user_id) FROM reviews r WHERE r.item_id = used.item_id) AS reviewers
FROM used LEFT JOIN stored_lists ON used.item_id = stored_lists.item_id
GROUP BY used.item_id
"""

RELATED_ITEMS = f"""
WITH {RATED},
population AS (SELECT count(DISTINCT user_id) AS users FROM rated),
items AS (
    SELECT item_id, sum(rating) / sqrt(users) AS level,
           sqrt(sum(rating * rating) - pow(sum(rating), 2) / users) AS spread
    FROM rated, population
    GROUP BY item_id, users
    HAVING min(rating) < max(rating) OR (count(*) < users AND max(rating) <> 0)
),
pairs AS (
    SELECT a.item_id, b.item_id AS related_id, sum(a.rating * b.rating) AS product,
           count(*) AS common_reviewers
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
),
correlated AS (
    SELECT p.*, (product - a.level * b.level) / (a.spread * b.spread) AS similarity
    FROM pairs p JOIN items a ON p.item_id = a.item_id JOIN items b ON related_id = b.item_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id
                           ORDER BY round(similarity, 9) DESC, related_id))::INT AS rank,
       related_id, similarity, common_reviewers
FROM correlated QUALIFY rank <= 30
"""
