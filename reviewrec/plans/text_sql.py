"""DuckDB reference queries for the text jobs that do not require PCA."""

from reviewrec.plans.shared_sql import SENTIMENT, TFIDF

REVIEW_SENTIMENT = f"""
WITH {SENTIMENT} SELECT review_id, polarity, subjectivity, opinion_words FROM scored
"""

CONTRADICTING_REVIEWS = f"""
WITH {SENTIMENT}
SELECT review_id, user_id, item_id, rating, polarity,
       CASE WHEN rating >= 4 THEN 'high_rating_negative_text'
            ELSE 'low_rating_positive_text' END AS kind
FROM scored
WHERE (rating >= 4 AND round(polarity, 9) < 0) OR (rating <= 2 AND round(polarity, 9) > 0)
"""

SUMMARY_TFIDF = f"WITH {TFIDF} SELECT * FROM weights"

STANDARDIZED_WEIGHTS = f"""
WITH {TFIDF},
matrix AS (
    SELECT term, coalesce(weight, 0) AS weight
    FROM (SELECT review_id, term FROM reviews, vocabulary) LEFT JOIN weights USING (review_id, term)
),
moments AS (
    SELECT term, avg(weight) AS mean,
           CASE WHEN max(weight) - min(weight) < 1e-12 THEN 1 ELSE stddev_pop(weight) END AS spread
    FROM matrix GROUP BY term
)
SELECT review_id, term, (weight - mean) / spread AS scaled, -mean / spread AS absent_scaled
FROM weights JOIN moments USING (term)
"""
