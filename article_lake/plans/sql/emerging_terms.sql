-- Log-likelihood ratio of each term between the last week's current articles and earlier ones.
WITH now AS (
  SELECT * FROM hot_articles
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY processing_timestamp DESC NULLS LAST, write_seq DESC) = 1
), sides AS (
  SELECT published >= TIMESTAMP '2024-01-25' AS recent, list_distinct(list_filter(
    regexp_extract_all(lower(concat_ws(' ', title, description)), '\p{L}+'), lambda t: length(t) >= 4)) AS terms
  FROM now WHERE published < TIMESTAMP '2024-02-01'
), sizes AS (
  SELECT count(*) FILTER (WHERE recent) AS r, count(*) FILTER (WHERE NOT recent) AS e FROM sides
), counts AS (
  SELECT term, count(*) FILTER (WHERE recent) AS a, count(*) FILTER (WHERE NOT recent) AS b
  FROM (SELECT recent, unnest(terms) AS term FROM sides) GROUP BY term
), scored AS (
  SELECT term, a, b, round(2 * (a * ln(a / (r * (a + b) / (r + e)))
    + CASE WHEN b > 0 THEN b * ln(b / (e * (a + b) / (r + e))) ELSE 0 END), 6) AS score
  FROM counts, sizes WHERE r > 0 AND e > 0 AND a * e > b * r
)
SELECT row_number() OVER (ORDER BY score DESC, term) AS rank, term, a AS recent, b AS earlier, score
FROM scored ORDER BY rank LIMIT 20
