SELECT id, booth_id, form_submitted_to_blo, blo_digitized, sir_status, file_path, updated_at,
       updated_at::DATE AS change_date
FROM {{changed_voters}}
WHERE (form_submitted_to_blo = 1 OR blo_digitized = 1) AND sir_status <> 'moved'
