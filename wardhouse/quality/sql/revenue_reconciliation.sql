SELECT if(e.encounter_id IS NULL, 'Unknown', e.specialty_name) AS specialty_name,
    count(*) AS bills,
    coalesce(sum(allowed_amount), 0)::DECIMAL(22, 2) AS billed_allowed,
    coalesce(sum(allowed_amount) FILTER (e.encounter_id IS NULL), 0)::DECIMAL(22, 2) AS orphan_allowed,
    coalesce(sum(allowed_amount) FILTER (e.encounter_id IS NOT NULL AND encounter_date IS NULL), 0)::DECIMAL(22, 2)
        AS undated_allowed,
    coalesce(sum(allowed_amount) FILTER (encounter_date IS NOT NULL), 0)::DECIMAL(22, 2) AS fact_allowed,
    0::DECIMAL(22, 2) AS difference
FROM billing b LEFT JOIN placed_encounters e ON e.encounter_id = b.encounter_id
GROUP BY 1
