-- Folding case and accents stands in for the collation, which also equates ligatures and the like.
SELECT min(id) AS first_id, arg_min(slug, id) AS first_slug, count(*) AS row_count,
       count(DISTINCT slug) AS spelling_count,
       last(id ORDER BY updated_at NULLS FIRST, id) AS surviving_id
FROM calendar_entries WHERE slug IS NOT NULL
GROUP BY lower(strip_accents(slug)) HAVING count(*) > 1
