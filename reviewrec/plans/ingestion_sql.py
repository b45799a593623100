"""DuckDB reference queries for the ingestion jobs."""

from reviewrec.plans.shared_sql import DELIVERED, DICTIONARIES, TFIDF

ACCEPTED_RECORDS = f"WITH {DELIVERED} SELECT * FROM delivered"

MERGED_RATINGS = f"""
WITH {DELIVERED}
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS rating_count,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM (SELECT user_id, item_id, rating, false AS is_new FROM reviews
      UNION ALL SELECT user_id, item_id, rating, true FROM delivered)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
GROUP BY user_id, item_id
"""

EXTENDED_DICTIONARIES = f"""
WITH {DELIVERED}, {DICTIONARIES},
arrived AS (SELECT * FROM delivered WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
fresh AS (
    SELECT kind, id, min(user_id) AS first_user
    FROM (SELECT 'user' AS kind, user_id AS id, user_id FROM arrived
          UNION ALL SELECT 'item', item_id, user_id FROM arrived)
    ANTI JOIN dictionaries USING (kind, id)
    GROUP BY kind, id
)
SELECT *, false AS added FROM dictionaries
UNION ALL
SELECT kind, id,
       ((SELECT count(*) FROM dictionaries d WHERE d.kind = fresh.kind)
        + row_number() OVER (PARTITION BY kind ORDER BY first_user, id))::INT,
       true
FROM fresh
"""

DELIVERED_TFIDF = rf"""
WITH {DELIVERED}, {TFIDF},
raw AS (
    SELECT file_id, record_no, term, sum(rarity) AS weight
    FROM (SELECT file_id, record_no,
                 unnest(regexp_extract_all(lower(summary), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
          FROM delivered)
    JOIN vocabulary USING (term)
    GROUP BY file_id, record_no, term
)
SELECT file_id, record_no, term,
       weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_id, record_no)) AS weight
FROM raw
"""
