-- Folding case and accents stands in for the collation, which also equates ligatures and the like.
WITH winners AS (
    SELECT *, lower(strip_accents(id)) AS folded FROM booth_voter
    WHERE sir_verified = 1 AND updated_at > '2026-07-10'
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY updated_at DESC, id DESC) = 1),
dest AS (SELECT *, lower(strip_accents(id)) AS folded FROM booth_voter_dest)
SELECT coalesce(dest.id, winners.id) AS id, winners.id AS source_id, winners.booth_id,
       winners.sir_verified, winners.sir_status, winners.updated_at, review_note
FROM winners LEFT JOIN dest USING (folded)
UNION ALL
SELECT id, NULL, booth_id, sir_verified, sir_status, updated_at, review_note
FROM dest ANTI JOIN winners USING (folded)
