WITH shared AS (
    SELECT dest_table, list(table_name ORDER BY table_name) AS writers
    FROM {{fleet_tables}} GROUP BY dest_table HAVING count(*) > 1),
offered AS (
    SELECT dest_table, record_id, count(*) AS offers, count(DISTINCT [row_json]) AS texts
    FROM {{fleet_rows}} GROUP BY ALL)
SELECT dest_table, writers, count(record_id) AS key_count,
       count(*) FILTER (offers > 1) AS shared_keys, count(*) FILTER (texts > 1) AS conflicting_keys
FROM shared LEFT JOIN offered USING (dest_table)
GROUP BY dest_table, writers
