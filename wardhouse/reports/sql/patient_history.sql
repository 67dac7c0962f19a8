WITH visits AS (
    SELECT f.*, e.provider_id AS named_provider_id,
        admitted - lag(admitted) OVER (PARTITION BY f.patient_id ORDER BY admitted) AS gap
    FROM facts f JOIN encounters e USING (encounter_id)
)
SELECT patient_id,
    count(encounter_id) AS total_encounters,
    count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_stays,
    count(*) FILTER (encounter_type = 'ER') AS emergency_visits,
    count(DISTINCT named_provider_id) AS providers_seen,
    min(admitted) AS first_visit,
    max(admitted) AS last_visit,
    max(gap)::INT AS longest_gap_days,
    coalesce(sum(total_allowed_amount), 0)::DECIMAL(22, 2) AS total_allowed_amount
FROM patients LEFT JOIN visits USING (patient_id)
GROUP BY ALL
