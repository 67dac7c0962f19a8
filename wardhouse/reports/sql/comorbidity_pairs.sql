WITH coded AS (SELECT DISTINCT encounter_id, icd10_code FROM diagnosis_bridge)
SELECT a.icd10_code AS first_code, b.icd10_code AS second_code,
    count(*) AS encounter_count, count(DISTINCT patient_id) AS patient_count
FROM coded a JOIN coded b USING (encounter_id) JOIN encounters USING (encounter_id)
WHERE a.icd10_code < b.icd10_code
GROUP BY ALL
