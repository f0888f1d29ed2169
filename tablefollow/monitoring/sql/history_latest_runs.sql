SELECT *, (row_number() OVER (same_table ORDER BY completed_at DESC, run_id DESC))::INT AS recency,
       least(10, count(*) OVER same_table)::INT AS total
FROM sync_history
WINDOW same_table AS (PARTITION BY table_name)
QUALIFY recency <= 10
