SELECT * FROM (
    SELECT 'encounters' AS table_name, encounter_id AS row_id, min(encounter_id) OVER (
        PARTITION BY patient_id, provider_id, encounter_type, encounter_date, discharge_date, department_id
    ) AS original_id
    FROM encounters
    UNION ALL
    SELECT 'billing', billing_id,
        min(billing_id) OVER (PARTITION BY encounter_id, claim_amount, allowed_amount, claim_date, claim_status)
    FROM billing
)
WHERE row_id <> original_id
