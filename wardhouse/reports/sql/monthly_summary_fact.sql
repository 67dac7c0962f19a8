SELECT year, month, specialty_name, encounter_type_code,
    count(*) AS total_encounters,
    count(DISTINCT [patient_id]) AS unique_patients,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_revenue,
    sum(total_claim_amount)::DECIMAL(22, 2) AS total_claim_amount
FROM facts
GROUP BY ALL
