WITH quantized AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_dot_product(q.steps, c.steps) DESC, c.vec_id
       )::INTEGER AS rank,
       c.vec_id,
       list_dot_product(q.steps, c.steps)::BIGINT AS score
FROM quantized q JOIN quantized c ON q.vec_id != c.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20
