-- Each version once, and whether it is verified and after the default position.
SELECT DISTINCT *,
       (sir_verified = 1 AND updated_at IS NOT NULL
        AND (updated_at, id) > (TIMESTAMP '2026-07-10', '0')) IS TRUE AS is_wanted
FROM booth_voter_feed
