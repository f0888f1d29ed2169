-- One row per id on both sides and other column, with both values as text.
WITH source AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM booth_voter)
    UNPIVOT INCLUDE NULLS (offered FOR column_name IN (COLUMNS(* EXCLUDE (id))))),
dest AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM booth_voter_dest)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (id)))))
SELECT *, offered IS DISTINCT FROM stored AS differs FROM source JOIN dest USING (id, column_name)
