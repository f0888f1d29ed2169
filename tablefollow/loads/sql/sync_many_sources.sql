WITH changes AS (
    SELECT * EXCLUDE (change_id, source_name, arrived_at, is_wanted),
           source_name AS written_by, count(*) OVER (PARTITION BY id) AS writer_count
    FROM {{current_source_rows}} WHERE is_wanted
    QUALIFY source_name = max(source_name) OVER (PARTITION BY id))
SELECT * REPLACE (coalesce(writer_count, 0) AS writer_count) FROM {{upserted_voters}}
