SELECT provider_id, icd10_code, count(DISTINCT encounter_id) AS encounter_count, provider_encounters,
    encounter_count / provider_encounters AS share
FROM (SELECT *, count(*) OVER (PARTITION BY provider_id) AS provider_encounters FROM facts)
JOIN diagnosis_bridge USING (encounter_id)
WHERE is_primary_diagnosis AND provider_id IS NOT NULL
GROUP BY provider_id, icd10_code, provider_encounters
