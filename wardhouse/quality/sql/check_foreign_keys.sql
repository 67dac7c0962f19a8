SELECT table_name, column_name, r.row_id, missing_id,
    (SELECT min(load_date) FROM identified_changes c WHERE c.source_table = parent AND c.row_id = missing_id)
        AS arrives_on
FROM (
    SELECT 'providers', provider_id, unnest(['specialty_id', 'department_id']),
        unnest([specialty_id, department_id]), unnest(['specialties', 'departments'])
    FROM providers
    UNION ALL
    SELECT 'encounters', encounter_id, unnest(['patient_id', 'provider_id', 'department_id']),
        unnest([patient_id, provider_id, department_id]), unnest(['patients', 'providers', 'departments'])
    FROM encounters
    UNION ALL
    SELECT 'encounter_diagnoses', encounter_diagnosis_id, unnest(['encounter_id', 'diagnosis_id']),
        unnest([encounter_id, diagnosis_id]), unnest(['encounters', 'diagnosis_codes'])
    FROM encounter_diagnoses
    UNION ALL
    SELECT 'encounter_procedures', encounter_procedure_id, unnest(['encounter_id', 'procedure_id']),
        unnest([encounter_id, procedure_id]), unnest(['encounters', 'procedure_codes'])
    FROM encounter_procedures
    UNION ALL
    SELECT 'billing', billing_id, 'encounter_id', encounter_id, 'encounters' FROM billing
) AS r (table_name, row_id, column_name, missing_id, parent)
WHERE missing_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM row_states p WHERE p.load_date IS NULL AND p.source_table = parent AND p.row_id = missing_id
)
