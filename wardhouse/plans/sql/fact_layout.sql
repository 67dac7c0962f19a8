SELECT year,
    count(*) AS encounters,
    min(date_key) AS first_date_key,
    max(date_key) AS last_date_key,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_amount,
    sum((SELECT count(*) FROM diagnosis_bridge b WHERE b.encounter_id = f.encounter_id))::BIGINT AS diagnosis_links,
    sum((SELECT count(*) FROM procedure_bridge b WHERE b.encounter_id = f.encounter_id))::BIGINT AS procedure_links
FROM facts f
GROUP BY year
