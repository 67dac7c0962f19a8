WITH shares AS (
    SELECT encounter_id, icd10_code, total_allowed_amount,
        cents // count(*) OVER encounter
            + if(diagnosis_id = min(diagnosis_id) OVER encounter, cents % count(*) OVER encounter, 0) AS share_cents
    FROM (SELECT *, (total_allowed_amount * 100)::HUGEINT AS cents FROM facts)
    JOIN diagnosis_bridge USING (encounter_id)
    WINDOW encounter AS (PARTITION BY encounter_id)
)
SELECT icd10_code,
    count(*) AS encounter_count,
    (sum(share_cents)::DECIMAL(24, 0) * 0.01)::DECIMAL(22, 2) AS allocated_revenue,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS involved_revenue
FROM (SELECT encounter_id, icd10_code, total_allowed_amount, sum(share_cents) AS share_cents FROM shares GROUP BY ALL)
GROUP BY ALL
