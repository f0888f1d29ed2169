SELECT * EXCLUDE (change_id, source_name, arrived_at, is_wanted), change_id, source_name,
       count(*) OVER (PARTITION BY id) AS version_count
FROM {{feed_versions}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
