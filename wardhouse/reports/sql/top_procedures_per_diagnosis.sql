WITH pairs AS (
    SELECT DISTINCT encounter_id, icd10_code, cpt_code
    FROM diagnosis_bridge JOIN procedure_bridge USING (encounter_id)
    WHERE icd10_code IS NOT NULL AND cpt_code IS NOT NULL
)
SELECT icd10_code,
    row_number() OVER (PARTITION BY icd10_code ORDER BY encounter_count DESC, cpt_code)::INT AS pair_rank,
    cpt_code,
    encounter_count,
    encounter_count / with_diagnosis AS share,
    encounter_count / with_diagnosis / (with_procedure / (SELECT count(DISTINCT encounter_id) FROM pairs)) AS lift
FROM (SELECT icd10_code, cpt_code, count(*) AS encounter_count FROM pairs GROUP BY ALL)
JOIN (SELECT icd10_code, count(DISTINCT encounter_id) AS with_diagnosis FROM pairs GROUP BY ALL) USING (icd10_code)
JOIN (SELECT cpt_code, count(DISTINCT encounter_id) AS with_procedure FROM pairs GROUP BY ALL) USING (cpt_code)
QUALIFY pair_rank <= 5
