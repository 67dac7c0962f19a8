SELECT table_name, column_name, checked_rows, null_keys::BIGINT AS null_keys, unknown_keys::BIGINT AS unknown_keys,
    0::BIGINT AS broken_keys
FROM (
    SELECT 'fact_encounters',
        unnest([
            'date_key', 'discharge_date_key', 'patient_key', 'provider_key', 'specialty_key', 'department_key',
            'encounter_type_key'
        ]),
        count(*),
        unnest([0, count(*) - count(discharged), 0, 0, 0, 0, 0]),
        unnest([
            0, 0, count(*) - count(patient_id), count(*) - count(provider_id), count(*) - count(specialty_id),
            count(*) - count(department_id), count(*) - count(encounter_type)
        ])
    FROM facts
    UNION ALL
    SELECT 'bridge_encounter_diagnoses', unnest(['encounter_key', 'diagnosis_key']), count(*), 0, 0
    FROM diagnosis_bridge
    UNION ALL
    SELECT 'bridge_encounter_procedures', unnest(['encounter_key', 'procedure_key', 'procedure_date_key']), count(*),
        unnest([0, 0, count(*) - count(procedure_date)]), 0
    FROM procedure_bridge
) AS counts (table_name, column_name, checked_rows, null_keys, unknown_keys)
