SELECT icd10_code, count(*) AS total_discharges, count(*) FILTER (readmitted) AS readmissions,
    ((20000 * readmissions + total_discharges) // (2 * total_discharges) * 0.0001)::DECIMAL(18, 4) AS readmission_rate,
    avg(length_of_stay_days) AS mean_stay_days
FROM discharged_stays
JOIN (SELECT DISTINCT encounter_id, icd10_code FROM diagnosis_bridge WHERE is_primary_diagnosis) USING (encounter_id)
GROUP BY icd10_code
