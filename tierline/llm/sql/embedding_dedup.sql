WITH RECURSIVE
parts AS (
    SELECT vec_id, label, len(embedding) AS dimension,
        unnest(embedding)::DOUBLE AS part, generate_subscripts(embedding, 1) AS axis
    FROM embeddings
),
norms AS (
    SELECT vec_id, sqrt(sum(part * part)) AS norm
    FROM parts
    GROUP BY vec_id
    HAVING count(*) = count(*) FILTER (isfinite(part)) AND bool_or(part != 0)
),
units AS MATERIALIZED (
    SELECT vec_id, label, dimension, axis, part / norm AS part FROM parts JOIN norms USING (vec_id)
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM units x JOIN units y USING (label, dimension, axis)
    WHERE x.vec_id != y.vec_id
    GROUP BY ALL
    HAVING sum(x.part * y.part) >= 0.98
),
reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON a = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reach
GROUP BY vec_id
