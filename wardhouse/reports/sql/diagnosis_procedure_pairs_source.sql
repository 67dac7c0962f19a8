SELECT icd10_code, cpt_code, count(*) AS encounter_count
FROM (SELECT DISTINCT encounter_id, icd10_code FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id))
JOIN (SELECT DISTINCT encounter_id, cpt_code FROM encounter_procedures JOIN procedure_codes USING (procedure_id))
    USING (encounter_id)
WHERE encounter_id IN (SELECT encounter_id FROM encounters)
GROUP BY ALL
