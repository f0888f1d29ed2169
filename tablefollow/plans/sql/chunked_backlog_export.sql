SELECT *, row_number() OVER (ORDER BY updated_at, id) AS row_no, (row_no - 1) // 500 + 1 AS chunk_no
FROM {{voter_backlog}}
