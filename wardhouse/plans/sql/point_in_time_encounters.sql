WITH dated AS (SELECT * FROM latest_encounters WHERE encounter_date IS NOT NULL),
matches AS (
    SELECT e.encounter_id, v.source_table, v.effective_start_date, v.last_name, v.gender, v.mrn, v.provider_name,
        v.credential
    FROM (
        SELECT *, unnest(['patients', 'providers']) AS source_table, unnest([patient_id, provider_id]) AS row_id
        FROM dated
    ) e
    JOIN versions v ON v.source_table = e.source_table AND v.row_id = e.row_id
    WHERE v.effective_start_date <= e.encounter_date OR v.previous_tracked IS NULL
    QUALIFY row_number() OVER (PARTITION BY e.encounter_id, v.source_table ORDER BY v.effective_start_date DESC) = 1
)
SELECT e.encounter_id,
    pa.effective_start_date AS patient_version_start, pa.last_name, pa.gender, pa.mrn,
    pr.effective_start_date AS provider_version_start, pr.provider_name, pr.credential
FROM dated e
LEFT JOIN matches pa ON pa.encounter_id = e.encounter_id AND pa.source_table = 'patients'
LEFT JOIN matches pr ON pr.encounter_id = e.encounter_id AND pr.source_table = 'providers'
