"""DuckDB reference queries for the exact coverage reports."""

from reviewrec.plans.shared_sql import FACTOR_VECTORS

COMMON_USERS = """
SELECT user_id, count(*) OVER () AS common_count
FROM (SELECT user_id FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      INTERSECT SELECT user_id FROM stored_scores)
"""

REQUEST_COVERAGE = f"""
WITH {FACTOR_VECTORS},
checked AS (
    SELECT DISTINCT request_id, user_id,
           EXISTS (SELECT 1 FROM reviews t WHERE t.user_id = q.user_id
                   AND item_id IS NOT NULL AND rating IS NOT NULL) AS has_reviews,
           EXISTS (SELECT 1 FROM stored_scores t WHERE t.user_id = q.user_id
                   AND item_id IS NOT NULL AND score IS NOT NULL) AS has_scores,
           EXISTS (SELECT 1 FROM factor_vectors t WHERE t.user_id = q.user_id) AS has_factors
    FROM recommendation_requests q
)
SELECT *, CASE WHEN has_reviews AND has_scores AND has_factors THEN 'full'
               WHEN has_reviews OR has_scores OR has_factors THEN 'partial'
               ELSE 'none' END AS status
FROM checked
"""
