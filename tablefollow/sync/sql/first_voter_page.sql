SELECT * FROM {{voter_backlog}} ORDER BY updated_at, id LIMIT 500
