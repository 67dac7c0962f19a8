SELECT icd10_code,
    count(DISTINCT encounter_id) AS encounter_count,
    count(DISTINCT encounter_id) FILTER (is_primary_diagnosis) AS primary_count
FROM diagnosis_bridge
GROUP BY ALL
