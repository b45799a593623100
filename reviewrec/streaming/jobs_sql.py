"""DuckDB reference queries that compute each streaming job's final table from the full input."""

from reviewrec.plans.shared_sql import DELIVERED, SENTIMENT, STORED_LISTS

_MONTH = "date_trunc('month', make_timestamp(epoch_us(reviewed_at)))::DATE"

FILE_LEDGER = f"""
WITH {DELIVERED}
SELECT file_id, count(record_no) AS records, count(record_no) - count(reason) AS accepted,
       count(*) FILTER (reason = 'missing_column') AS missing_column,
       count(*) FILTER (reason = 'field_count') AS field_count,
       count(*) FILTER (reason = 'bad_rating') AS bad_rating
FROM files LEFT JOIN records USING (file_id) GROUP BY file_id
"""

CURRENT_PAIR_RATINGS = """
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS review_count,
       max(review_id) AS last_review_id
FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""

CURRENT_USER_PROFILES = f"""
WITH {SENTIMENT},
named AS (
    SELECT user_id, user_name FROM reviews WHERE user_id IS NOT NULL
    QUALIFY review_id = min(review_id) OVER (PARTITION BY user_id)
),
pairs AS (
    SELECT user_id, item_id, avg(rating) AS r, avg(polarity) AS p, avg(subjectivity) AS s
    FROM scored WHERE item_id IS NOT NULL GROUP BY user_id, item_id
)
SELECT user_id, user_name, count(item_id) AS items, avg(r) AS rating, avg(p) AS polarity,
       avg(s) AS subjectivity
FROM named LEFT JOIN pairs USING (user_id) GROUP BY user_id, user_name
"""

ITEM_MONTHLY_SENTIMENT = f"""
WITH {SENTIMENT}
SELECT item_id, {_MONTH} AS "month", count(*) AS review_count, avg(rating) AS rating,
       avg(polarity) AS polarity, avg(subjectivity) AS subjectivity
FROM scored WHERE item_id IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY ALL
"""

MONTHLY_SCORE_ERROR = f"""
SELECT {_MONTH} AS "month", count(*) AS review_count, count(score) AS matched,
       sqrt(avg(pow(score - rating, 2))) AS rmse
FROM reviews
LEFT JOIN (SELECT user_id, item_id, avg(score) AS score FROM stored_scores GROUP BY ALL)
    USING (user_id, item_id)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND reviewed_at IS NOT NULL
GROUP BY ALL
"""

REQUEST_ANSWERS = f"""
WITH {STORED_LISTS}
SELECT request_id, rank, user_id, item_id, source, confidence
FROM (SELECT DISTINCT request_id, user_id FROM recommendation_requests)
JOIN stored_lists USING (user_id)
"""
