"""DuckDB SQL equivalents of the queries in ``corate.queries.similarity``."""

from corate.queries.shared_sql import (
    CENTERED,
    COMPLETE_RATINGS,
    MATRIX,
    MERGED_EVENTS,
    MODEL,
    PAIR_RANDOM_DRAW,
)

ITEM_NORMS = f"WITH {MODEL} SELECT * FROM norms"

PAIR_NUMERATORS = f"""
WITH {MODEL}
SELECT item_1_id, item_2_id, count(DISTINCT user_id) AS n_coraters, count(*) AS n_products,
    round(sum(product), 9) AS numerator
FROM products GROUP BY ALL
"""

SIMILARITY_MATRIX = f"WITH {MODEL} SELECT * FROM matrix"

EXPORTED_MATRIX = f"WITH {MODEL} SELECT item_1_id, item_2_id, similarity::FLOAT AS similarity FROM matrix"

REFRESHED_MATRIX = f"WITH {MERGED_EVENTS}, rated AS (FROM merged), {CENTERED}, {MATRIX} SELECT * FROM matrix"

MODEL_SUMMARY = f"""
WITH {MODEL},
entries AS (
    SELECT 'centered_ratings' AS artifact, normalized_rating AS entry FROM centered
    UNION ALL SELECT 'user_means', average_rating FROM means
    UNION ALL SELECT 'similarity', similarity FROM matrix
)
SELECT names.artifact, count(entries.artifact) AS n_rows, count(entries.artifact) - count(entry) AS n_undefined,
    min(entry) AS min_value, max(entry) AS max_value
FROM (VALUES ('centered_ratings'), ('user_means'), ('similarity')) AS names(artifact)
LEFT JOIN entries ON entries.artifact = names.artifact
GROUP BY ALL
"""

MOST_SIMILAR_ITEMS = f"WITH {MODEL} SELECT * FROM most_similar"

STRONGLY_SIMILAR_ITEMS = (
    f"WITH {MODEL} SELECT * FROM most_similar WHERE similarity >= 0.5"
)

NEIGHBOR_LISTS = f"""
WITH {MODEL}
SELECT item_id, list(struct_pack(neighbor_id, similarity) ORDER BY neighbor_rank) AS neighbors,
    round(sum(similarity), 9) AS similarity_sum
FROM neighbors GROUP BY ALL
"""

NEIGHBOR_CHANGES = f"""
WITH {MERGED_EVENTS},
old AS (WITH rated AS (FROM deduplicated), {CENTERED}, {MATRIX} FROM neighbors),
new AS (WITH rated AS (FROM merged), {CENTERED}, {MATRIX} FROM neighbors)
SELECT item_id, neighbor_id, old.neighbor_rank AS old_rank, new.neighbor_rank AS new_rank,
    CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left' ELSE 'moved' END AS change_kind
FROM old FULL JOIN new USING (item_id, neighbor_id)
WHERE old_rank IS DISTINCT FROM new_rank
"""

CORATER_SIMILARITY = f"""
WITH {MODEL}
SELECT a.neighbor_id AS item_1_id, b.neighbor_id AS item_2_id, count(*) AS n_coraters,
    CASE WHEN least(sqrt(sum(a.opinion ** 2)), sqrt(sum(b.opinion ** 2))) >= 1e-9
        THEN round(sum(a.opinion * b.opinion) / sqrt(sum(a.opinion ** 2)) / sqrt(sum(b.opinion ** 2)), 9)
    END AS similarity
FROM opinions AS a JOIN opinions AS b USING (user_id)
WHERE a.neighbor_id < b.neighbor_id
GROUP BY ALL HAVING count(*) >= 3
"""

CAPPED_MATRIX = f"""
WITH {COMPLETE_RATINGS},
rated AS (FROM complete QUALIFY dense_rank() OVER (PARTITION BY user_id ORDER BY {PAIR_RANDOM_DRAW}, item_id) <= 50),
{CENTERED}, {MATRIX}
SELECT * FROM matrix
"""

ITEM_GROUPS = f"""
WITH RECURSIVE {MODEL},
links AS (FROM edges WHERE similarity >= 0.5),
reach(item_id, member) AS (
    SELECT item_id, item_id FROM norms
    UNION SELECT reach.item_id, neighbor_id FROM reach JOIN links ON links.item_id = member
)
SELECT item_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""

RELATED_ITEMS = f"""
WITH RECURSIVE {MODEL},
links AS (SELECT item_id, neighbor_id, least(similarity, 1) AS weight FROM most_similar WHERE similarity > 0),
paths(item_id, related_id, weight, hops) AS (
    SELECT *, 1 FROM links
    UNION ALL
    SELECT paths.item_id, neighbor_id, paths.weight * links.weight, hops + 1
    FROM paths JOIN links ON links.item_id = related_id WHERE hops < 4
),
best AS (
    SELECT item_id, related_id, round(max(weight), 9) AS strength, min(hops) = 1 AS is_direct
    FROM paths WHERE item_id <> related_id GROUP BY ALL
)
SELECT item_id, related_id,
    row_number() OVER (PARTITION BY item_id ORDER BY strength DESC, related_id)::INTEGER AS related_rank,
    strength, is_direct
FROM best QUALIFY related_rank <= 10
"""
