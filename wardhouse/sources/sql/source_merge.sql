WITH merged AS (
    SELECT source_table AS table_name,
        max(content) FILTER (load_date IS NULL) AS extracted,
        max(content) FILTER (load_date IS NOT NULL AND is_latest) AS winner
    FROM state_steps
    GROUP BY source_table, row_id
)
SELECT table_name,
    count(extracted) AS rows_before,
    count(winner) FILTER (extracted IS NULL) AS inserted,
    count(*) FILTER (winner <> extracted) AS updated,
    count(*) FILTER (winner = extracted) AS rewritten,
    count(coalesce(winner, extracted)) AS rows_after
FROM unnest([
    'specialties', 'departments', 'providers', 'patients', 'diagnosis_codes', 'procedure_codes', 'encounters',
    'encounter_diagnoses', 'encounter_procedures', 'billing'
]) AS production (table_name)
LEFT JOIN merged USING (table_name)
GROUP BY table_name
