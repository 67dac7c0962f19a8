WITH members AS (
    SELECT source_table,
        bool_or(load_date IS NULL) AS was_extracted,
        max(tracked) FILTER (load_date IS NULL) <> max(tracked) FILTER (is_latest) AS has_second_version
    FROM state_steps
    GROUP BY source_table, row_id
)
SELECT table_name,
    count(*) FILTER (was_extracted) AS rows_before,
    count(was_extracted) + count(*) FILTER (has_second_version) AS rows_after,
    0::BIGINT AS keys_moved
FROM (VALUES
    ('dim_specialty', 'specialties'), ('dim_department', 'departments'), ('dim_diagnosis', 'diagnosis_codes'),
    ('dim_procedure', 'procedure_codes'), ('dim_patient', 'patients'), ('dim_provider', 'providers')
) AS dimensions (table_name, source_table)
LEFT JOIN members USING (source_table)
GROUP BY table_name
UNION ALL
SELECT 'fact_encounters', (SELECT count(*) FROM facts), (SELECT count(*) FROM latest_facts), 0
