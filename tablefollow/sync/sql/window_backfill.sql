WITH changes AS (
    SELECT * FROM booth_voter
    WHERE sir_verified = 1 AND updated_at >= '2026-06-01' AND updated_at < '2026-07-10')
SELECT *, id IN (SELECT id FROM changes) AS backfilled FROM {{upserted_voters}}
