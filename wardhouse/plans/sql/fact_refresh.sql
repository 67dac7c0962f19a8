WITH loads AS (
    SELECT *,
        (diagnosis_count, procedure_count, total_allowed_amount, total_claim_amount, length_of_stay_days) AS measures
    FROM (SELECT 1 AS load, * FROM facts UNION ALL SELECT 2, * FROM latest_facts)
),
first_loaded AS (SELECT * FROM loads QUALIFY load = min(load) OVER (PARTITION BY encounter_id)),
last_loaded AS (SELECT * FROM loads QUALIFY load = max(load) OVER (PARTITION BY encounter_id))
SELECT encounter_id, f.date_key, f.discharge_date_key, f.is_readmission_candidate,
    l.diagnosis_count, l.procedure_count, l.total_allowed_amount, l.total_claim_amount, l.length_of_stay_days,
    CASE
        WHEN f.load = 2 THEN 'inserted'
        WHEN f.measures IS DISTINCT FROM l.measures THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM first_loaded f JOIN last_loaded l USING (encounter_id)
