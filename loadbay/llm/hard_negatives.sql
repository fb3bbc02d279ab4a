WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
           list_sum([pair[1] * pair[2] FOR pair IN list_zip(anchor.vector, other.vector)])::BIGINT
               AS score
    FROM vectors anchor
    JOIN vectors other ON other.vec_id != anchor.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score,
           row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id)::INT
               AS positive_rank
    FROM scores
    WHERE alike
    QUALIFY positive_rank <= 5
)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT
           AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score, positive_rank
FROM positives
JOIN scores USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 80 * positive_score AND 100 * positive_score
QUALIFY rank <= 5
