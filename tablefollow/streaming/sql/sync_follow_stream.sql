WITH changes AS (
    SELECT * EXCLUDE (source_name, arrived_at, is_wanted) FROM {{feed_versions}} WHERE is_wanted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) = 1)
SELECT * FROM {{upserted_voters}}
