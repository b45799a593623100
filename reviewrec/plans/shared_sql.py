"""Common table expressions shared by the DuckDB reference queries.

The queries favour readability over performance: they compare all pairs and sort whole tables.
"""

RATED = """rated AS (
    SELECT user_id, item_id, avg(rating) AS rating
    FROM reviews
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    GROUP BY user_id, item_id
)"""

SPLIT = f"""{RATED},
parts AS (
    SELECT *, CASE WHEN ('0x' || left(md5('0|' || user_id || '|' || item_id), 8))::BIGINT % 100 < 70
                   THEN 'train' ELSE 'heldout' END AS split
    FROM rated
),
train AS (SELECT user_id, item_id, rating FROM parts WHERE split = 'train'),
heldout AS (SELECT user_id, item_id, rating FROM parts WHERE split = 'heldout')"""

DICTIONARIES = """pairs AS (
    SELECT user_id, item_id, avg(rating) AS rating
    FROM reviews WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
),
dictionaries AS (
    SELECT 'user' AS kind, user_id AS id, (row_number() OVER (ORDER BY user_id))::INT AS idx
    FROM pairs GROUP BY user_id
    UNION ALL
    SELECT 'item', item_id, (row_number() OVER (ORDER BY min(user_id), item_id))::INT
    FROM pairs GROUP BY item_id
)"""

SENTIMENT = r"""word_lists AS (
    SELECT review_id, regexp_extract_all(lower(review_text), '[\p{L}\p{N}_'']+') AS words
    FROM reviews
),
tokens AS (
    SELECT review_id, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM word_lists
),
in_context AS (
    SELECT review_id, kind, coalesce(polarity, 0) AS p, coalesce(subjectivity, 0) AS s,
           lag(kind) OVER text AS previous, lag(kind, 2) OVER text AS earlier,
           CASE WHEN lag(kind) OVER text = 'intensifier'
                THEN coalesce(lag(intensity) OVER text, 1) ELSE 1 END AS factor
    FROM tokens LEFT JOIN sentiment_lexicon USING (term)
    WINDOW text AS (PARTITION BY review_id ORDER BY place)
),
opinions AS (
    SELECT review_id, count(*) AS found,
           avg(greatest(-1, least(1, p * factor))
               * CASE WHEN previous = 'negator'
                           OR (previous = 'intensifier' AND earlier = 'negator')
                      THEN -0.5 ELSE 1 END) AS p,
           avg(greatest(0, least(1, s * factor))) AS s
    FROM in_context WHERE kind = 'word' GROUP BY review_id
),
scored AS (
    SELECT reviews.*, coalesce(p, 0) AS polarity, coalesce(s, 0) AS subjectivity,
           coalesce(found, 0)::INT AS opinion_words
    FROM reviews LEFT JOIN opinions USING (review_id)
)"""

TFIDF = r"""occurrences AS (
    SELECT review_id, term, count(*) AS times
    FROM (SELECT review_id, unnest(regexp_extract_all(lower(summary), '[\p{L}\p{N}_]{2,}')) AS term
          FROM reviews)
    GROUP BY review_id, term
),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM reviews)) / (1 + count(*))) + 1 AS rarity
    FROM occurrences GROUP BY term
),
weights AS (
    SELECT review_id, term,
           times * rarity / sqrt(sum(pow(times * rarity, 2)) OVER (PARTITION BY review_id))
               AS weight
    FROM occurrences JOIN vocabulary USING (term)
)"""

DELIVERED = r"""files AS (
    SELECT DISTINCT file_id,
           regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:[^"\r\n]|"[^"]*")+')
               AS lines
    FROM review_files
),
field_lists AS (
    SELECT file_id, place,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
           ) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM files)
),
records AS (
    SELECT r.file_id, (r.place - 1)::INT AS record_no,
           r.fields[list_position(h.fields, 'reviewerID')] AS user_id,
           r.fields[list_position(h.fields, 'reviewerName')] AS user_name,
           r.fields[list_position(h.fields, 'asin')] AS item_id,
           r.fields[list_position(h.fields, 'overall')] AS stars,
           r.fields[list_position(h.fields, 'summary')] AS summary,
           r.fields[list_position(h.fields, 'reviewText')] AS review_text,
           CASE WHEN NOT list_has_all(h.fields, ['reviewerID', 'asin', 'overall'])
                    THEN 'missing_column'
                WHEN len(r.fields) <> len(h.fields) THEN 'field_count'
                WHEN NOT regexp_full_match(stars, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_rating'
           END AS reason
    FROM field_lists r JOIN field_lists h ON r.file_id = h.file_id AND h.place = 1 AND r.place > 1
),
delivered AS (
    SELECT file_id, record_no, user_id, user_name, item_id, try_cast(stars AS DOUBLE) AS rating,
           summary, review_text
    FROM records WHERE reason IS NULL
)"""

FACTOR_VECTORS = """factor_vectors AS (
    SELECT * FROM (SELECT user_id, list_value(*COLUMNS(* EXCLUDE user_id)) AS v FROM stored_factors)
    WHERE list_max(v) > list_min(v)
)"""

FACTOR_SIMILARITIES = f"""{FACTOR_VECTORS},
centred AS MATERIALIZED (
    SELECT user_id, list_transform(v, lambda x: x - list_avg(v)) AS v FROM factor_vectors
),
similarities AS (
    SELECT a.user_id, b.user_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM centred a JOIN centred b ON a.user_id <> b.user_id
)"""

FACTOR_NEIGHBOURS = f"""{FACTOR_SIMILARITIES},
neighbours AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id
                               ORDER BY round(similarity, 9) DESC, neighbour_id) - 1)::INT AS rank,
           neighbour_id, similarity
    FROM similarities WHERE similarity < 0.999
    QUALIFY rank BETWEEN 1 AND 30
)"""

STORED_LISTS = f"""{RATED},
{FACTOR_NEIGHBOURS},
tensor_candidates AS (
    SELECT n.user_id, r.item_id, 'tensor' AS source, 20 * n.similarity * r.rating AS confidence
    FROM neighbours n JOIN rated r ON n.neighbour_id = r.user_id
),
tensor_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id
                                  ORDER BY round(confidence, 9) DESC, item_id))::INT AS rank
    FROM tensor_candidates QUALIFY rank <= 30
),
als_candidates AS (
    SELECT user_id, item_id, 'als' AS source, 20 * score AS confidence
    FROM stored_scores WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND score IS NOT NULL
),
stored_lists AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id
                               ORDER BY round(confidence, 9) DESC, item_id, source))::INT AS rank,
           item_id, source, confidence
    FROM (SELECT * FROM als_candidates UNION ALL SELECT * EXCLUDE rank FROM tensor_lists)
    QUALIFY rank <= 30
)"""

DISPLAY_TITLES = """titles AS (
    SELECT item_id, min(title) AS title FROM product_metadata WHERE title <> '' GROUP BY item_id
)"""

REQUESTED_USERS_FILTER = "user_id IN (SELECT user_id FROM recommendation_requests)"
