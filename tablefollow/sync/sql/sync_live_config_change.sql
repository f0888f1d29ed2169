WITH numbered AS (
    SELECT id, booth_id, sir_verified, positive, updated_at,
           row_number() OVER (ORDER BY updated_at, id) AS n
    FROM {{changed_voters}}),
one_poll AS (SELECT *, 1 AS poll_no FROM numbered WHERE sir_verified = 1 ORDER BY n LIMIT 500),
two_polls AS (
    SELECT * FROM one_poll
    UNION ALL
    (SELECT *, 2 FROM numbered
     WHERE (sir_verified = 1 OR positive = 1) AND n > (SELECT coalesce(max(n), 0) FROM one_poll)
     ORDER BY n LIMIT 1000))
SELECT * EXCLUDE (n) FROM two_polls
UNION ALL
SELECT * EXCLUDE (n), 4 FROM numbered WHERE n > (SELECT coalesce(max(n), 0) FROM two_polls)
