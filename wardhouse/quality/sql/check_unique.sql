SELECT table_name, key_columns, key_value,
    count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (
    SELECT 'specialties', 'specialty_id', specialty_id::VARCHAR, specialty_id FROM specialties
    UNION ALL SELECT 'specialties', 'specialty_code', specialty_code, specialty_id FROM specialties
    UNION ALL SELECT 'departments', 'department_id', department_id, department_id FROM departments
    UNION ALL SELECT 'providers', 'provider_id', provider_id, provider_id FROM providers
    UNION ALL SELECT 'patients', 'patient_id', patient_id, patient_id FROM patients
    UNION ALL SELECT 'patients', 'mrn', mrn, patient_id FROM patients
    UNION ALL SELECT 'diagnosis_codes', 'diagnosis_id', diagnosis_id, diagnosis_id FROM diagnosis_codes
    UNION ALL SELECT 'procedure_codes', 'procedure_id', procedure_id, procedure_id FROM procedure_codes
    UNION ALL SELECT 'encounters', 'encounter_id', encounter_id, encounter_id FROM encounters
    UNION ALL SELECT 'billing', 'billing_id', billing_id, billing_id FROM billing
    UNION ALL SELECT 'encounter_diagnoses', 'encounter_diagnosis_id', encounter_diagnosis_id, encounter_diagnosis_id
    FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_diagnoses', 'encounter_id,diagnosis_id', encounter_id || ',' || diagnosis_id,
        encounter_diagnosis_id
    FROM encounter_diagnoses
    UNION ALL SELECT 'encounter_procedures', 'encounter_procedure_id', encounter_procedure_id, encounter_procedure_id
    FROM encounter_procedures
    UNION ALL
    SELECT 'encounter_procedures', 'encounter_id,procedure_id', encounter_id || ',' || procedure_id,
        encounter_procedure_id
    FROM encounter_procedures
) AS keys (table_name, key_columns, key_value, row_id)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
