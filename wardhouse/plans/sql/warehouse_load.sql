SELECT table_name, row_count::BIGINT AS row_count, unknown_rows::BIGINT AS unknown_rows
FROM (VALUES
    ('dim_date', (
        SELECT count(DISTINCT day) FROM (
            SELECT unnest([encounter_date::DATE, discharge_date::DATE]) AS day FROM encounters
            UNION ALL SELECT procedure_date FROM encounter_procedures
            UNION ALL SELECT claim_date FROM billing
        )
    ), 0),
    ('dim_patient', (SELECT count(*) FROM patients), 1),
    ('dim_provider', (SELECT count(*) FROM providers), 1),
    ('dim_specialty', (SELECT count(*) FROM specialties), 1),
    ('dim_department', (SELECT count(*) FROM departments), 1),
    ('dim_encounter_type', (SELECT count(DISTINCT encounter_type) FROM encounters), 1),
    ('dim_diagnosis', (SELECT count(*) FROM diagnosis_codes), 0),
    ('dim_procedure', (SELECT count(*) FROM procedure_codes), 0),
    ('fact_encounters', (SELECT count(*) FROM facts), 0),
    ('bridge_encounter_diagnoses', (SELECT count(*) FROM diagnosis_bridge), 0),
    ('bridge_encounter_procedures', (SELECT count(*) FROM procedure_bridge), 0)
) AS stored (table_name, row_count, unknown_rows)
