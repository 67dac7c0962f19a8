SELECT table_name, column_name, row_id, length(text)::INT AS text_length, NULL::DECIMAL(22, 2) AS amount
FROM (
    SELECT source_table AS table_name, * FROM row_states WHERE load_date IS NULL
) UNPIVOT (text FOR column_name IN (
    first_name, last_name, specialty_name, department_name, icd10_description, cpt_description, encounter_type,
    claim_status, mrn, credential, specialty_code, icd10_code, cpt_code, gender
))
WHERE length(text) > CASE
    WHEN column_name LIKE '%description' THEN 200
    WHEN column_name LIKE '%name' THEN 100
    WHEN column_name IN ('encounter_type', 'claim_status') THEN 50
    WHEN column_name IN ('mrn', 'credential') THEN 20
    WHEN column_name LIKE '%code' THEN 10
    ELSE 1
END
UNION ALL
SELECT 'fact_encounters', column_name, encounter_id, NULL, amount
FROM facts UNPIVOT (amount FOR column_name IN (total_allowed_amount, total_claim_amount))
WHERE abs(amount) > 9999999999.99
