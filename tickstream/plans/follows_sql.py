"""DuckDB SQL equivalents of the queries in ``follows``."""

_EDGES = """
edges AS MATERIALIZED (
    SELECT DISTINCT follower_id AS src, followed_id AS dst
    FROM follow_edges
    WHERE follower_id IS NOT NULL AND followed_id IS NOT NULL
),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
"""

_RANK_ITERATIONS = ",\n".join(f"""ranks_{iteration + 1} AS (
        SELECT dst AS id, 0.15 + 0.85 * sum(score / degree) AS score
        FROM links JOIN ranks_{iteration} ON id = src
        GROUP BY dst
    )""" for iteration in range(10))

LINK_RANK_TEN_ROUNDS = f"""
WITH {_EDGES},
links AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS degree FROM edges),
ranks_0 AS (SELECT DISTINCT src AS id, 1::DOUBLE AS score FROM edges),
{_RANK_ITERATIONS}
SELECT id AS member_id, score AS rank_score FROM ranks_10
"""

TRANSITIVE_CLOSURE = f"""
WITH RECURSIVE {_EDGES},
reach(from_id, to_id) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT from_id, dst FROM reach JOIN edges ON src = to_id
)
SELECT * FROM reach
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_EDGES},
both_ways AS MATERIALIZED (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
least_ids(id, least_id) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(changed.least_id)
    FROM least_ids AS changed
    JOIN both_ways ON src = changed.id
    JOIN recurring.least_ids AS known ON known.id = dst
    WHERE changed.least_id < known.least_id
    GROUP BY dst
)
SELECT member_id, handle, least_id AS component_id, component_size
FROM (SELECT *, count(*) OVER (PARTITION BY least_id) AS component_size FROM least_ids)
JOIN member_profiles ON member_id = id
"""

SHORTEST_PATHS = f"""
WITH RECURSIVE {_EDGES},
best(id, total) USING KEY (id) AS (
    SELECT id, CASE WHEN id = 42 THEN 0 ELSE 'Infinity'::DOUBLE END FROM vertices
    UNION ALL
    SELECT followed_id, min(changed.total + distance)
    FROM best AS changed
    JOIN follow_edges ON follower_id = changed.id
    JOIN recurring.best AS known ON known.id = followed_id
    WHERE isfinite(distance) AND distance >= 0 AND changed.total + distance < known.total
    GROUP BY followed_id
)
SELECT id AS member_id, total AS total_distance FROM best
"""

TRIANGLE_COUNTS = f"""
WITH {_EDGES},
pairs AS (
    SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high FROM edges WHERE src <> dst
),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS id
    FROM pairs AS a
    JOIN pairs AS b ON b.low = a.high
    JOIN pairs AS c ON c.low = a.low AND c.high = b.high
)
SELECT member_id, handle, count(corners.id) AS triangles
FROM member_profiles
JOIN vertices ON vertices.id = member_id
LEFT JOIN corners ON corners.id = member_id
GROUP BY ALL
"""

OLDER_FOLLOWERS = """
SELECT followed.member_id, followed.age, count(*) AS older_count,
       avg(follower.age) AS avg_older_age
FROM follow_edges
JOIN member_profiles AS follower ON follower.member_id = follower_id
JOIN member_profiles AS followed ON followed.member_id = followed_id
WHERE follower.age > followed.age
GROUP BY ALL
"""
