-- For vectors of one length whose scores stay below 2^53, where doubles are exact.
WITH quantised AS (
    SELECT vec_id, min([floor(256 * x::DOUBLE) FOR x IN embedding]) AS components
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.components, other.components) AS score
    FROM quantised asked JOIN quantised other ON other.vec_id != asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score::BIGINT AS score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
