WITH by_mrn AS (SELECT mrn, max(patient_id) AS matched_patient_id FROM patients WHERE mrn <> '' GROUP BY mrn),
by_code AS (
    SELECT * FROM specialties WHERE specialty_code <> ''
    QUALIFY specialty_id = max(specialty_id) OVER (PARTITION BY specialty_code)
)
SELECT e.encounter_id, by_mrn.mrn, by_mrn.matched_patient_id, by_code.specialty_code,
    by_code.specialty_id AS matched_specialty_id,
    if(by_code.specialty_id IS NULL, 'Unknown', by_code.specialty_name) AS specialty_name
FROM facts e
LEFT JOIN patients p ON p.patient_id = e.patient_id
LEFT JOIN by_mrn ON by_mrn.mrn = p.mrn
LEFT JOIN specialties s ON s.specialty_id = e.specialty_id
LEFT JOIN by_code ON by_code.specialty_code = s.specialty_code
