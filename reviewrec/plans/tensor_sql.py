"""DuckDB reference query for the interaction tensor."""

from reviewrec.plans.shared_sql import SENTIMENT

INTERACTION_TENSOR = f"""
WITH {SENTIMENT}
SELECT user_id, item_id, coalesce(avg(rating), 0) AS rating, avg(polarity) AS polarity,
       avg(subjectivity) AS subjectivity
FROM scored WHERE user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
"""
