WITH RECURSIVE records AS (
    SELECT DISTINCT patient_id, date_of_birth, nullif(mrn, '') AS mrn,
        nullif(lower(trim(first_name, ' ')), '') AS first_name, nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM (
        SELECT * FROM patients
        UNION ALL BY NAME SELECT * FROM source_changes WHERE source_table = 'patients' AND patient_id IS NOT NULL
    )
),
links (patient_id, other_id) AS (
    SELECT a.patient_id, b.patient_id FROM records a JOIN records b USING (mrn)
    UNION SELECT a.patient_id, b.patient_id FROM records a JOIN records b USING (date_of_birth, first_name, last_name)
),
reachable (patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM records
    UNION SELECT r.patient_id, l.other_id FROM reachable r JOIN links l ON l.patient_id = r.other_id
)
SELECT patient_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_size FROM reachable GROUP BY patient_id
