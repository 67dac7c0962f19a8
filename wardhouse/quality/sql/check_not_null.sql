SELECT * FROM (
    SELECT 'encounters', 'encounter_date', encounter_id, 'not_loaded' FROM encounters WHERE encounter_date IS NULL
    UNION ALL SELECT 'encounters', 'patient_id', encounter_id, 'unknown_key' FROM encounters WHERE patient_id IS NULL
    UNION ALL SELECT 'encounters', 'provider_id', encounter_id, 'unknown_key' FROM encounters WHERE provider_id IS NULL
    UNION ALL SELECT 'encounters', 'department_id', encounter_id, 'unknown_key'
    FROM encounters WHERE department_id IS NULL
    UNION ALL SELECT 'encounters', 'encounter_type', encounter_id, 'unknown_key'
    FROM encounters WHERE encounter_type IS NULL
    UNION ALL SELECT 'providers', 'specialty_id', provider_id, 'unknown_key' FROM providers WHERE specialty_id IS NULL
    UNION ALL SELECT 'encounter_diagnoses', 'encounter_id', encounter_diagnosis_id, 'not_loaded'
    FROM encounter_diagnoses WHERE encounter_id IS NULL
    UNION ALL SELECT 'encounter_diagnoses', 'diagnosis_id', encounter_diagnosis_id, 'not_loaded'
    FROM encounter_diagnoses WHERE diagnosis_id IS NULL
    UNION ALL SELECT 'encounter_procedures', 'encounter_id', encounter_procedure_id, 'not_loaded'
    FROM encounter_procedures WHERE encounter_id IS NULL
    UNION ALL SELECT 'encounter_procedures', 'procedure_id', encounter_procedure_id, 'not_loaded'
    FROM encounter_procedures WHERE procedure_id IS NULL
) AS gaps (table_name, column_name, row_id, effect)
