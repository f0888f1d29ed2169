-- The source rows after the default position, verified or not.
SELECT * FROM booth_voter
WHERE updated_at > TIMESTAMP '2026-07-10' OR (updated_at = TIMESTAMP '2026-07-10' AND id > '0')
