"""DuckDB reference queries for exact similarity between stored user factors."""

from reviewrec.plans.shared_sql import FACTOR_NEIGHBOURS, FACTOR_SIMILARITIES

LATENT_NEIGHBOURS = f"WITH {FACTOR_NEIGHBOURS} SELECT * FROM neighbours"

NEAR_IDENTICAL_PAIRS = f"""
WITH {FACTOR_SIMILARITIES}
SELECT user_id, neighbour_id AS other_id, similarity
FROM similarities WHERE similarity >= 0.999 AND user_id < neighbour_id
"""

NEAR_IDENTICAL_GROUPS = f"""
WITH RECURSIVE {FACTOR_SIMILARITIES},
links AS MATERIALIZED (SELECT user_id, neighbour_id FROM similarities WHERE similarity >= 0.999),
reach AS (
    SELECT user_id, neighbour_id AS reached FROM links
    UNION
    SELECT reach.user_id, links.neighbour_id FROM reach JOIN links ON reached = links.user_id
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
"""
