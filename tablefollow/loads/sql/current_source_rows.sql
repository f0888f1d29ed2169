SELECT * FROM {{feed_versions}}
QUALIFY row_number() OVER (
    PARTITION BY source_name, id ORDER BY arrived_at DESC, change_id DESC) = 1
