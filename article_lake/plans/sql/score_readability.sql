-- Flesch reading ease of every hot-log description, rounded to 4 places (exact decimal rounding
-- of the computed double, half up).
WITH c AS (
  SELECT write_seq, description,
         len(regexp_extract_all(description, '\p{L}+')) AS w,
         greatest(len(regexp_extract_all(description, '[.!?]+')), 1) AS s,
         len(regexp_extract_all(lower(description), '[aeiouyàâäáéèêëíîïóôöúùûü]+')) AS y0
  FROM hot_articles
)
SELECT write_seq,
       CASE WHEN description IS NULL OR w = 0 THEN NULL
            ELSE CAST(round(CAST(206.835::DOUBLE - 1.015::DOUBLE * w / s - 84.6::DOUBLE * greatest(y0, w) / w AS DECIMAL(38, 18)), 4) AS DOUBLE) END AS readability_score
FROM c
