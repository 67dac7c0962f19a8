SELECT gender,
    CASE
        WHEN patient_id IS NULL THEN 'Unknown'
        WHEN age < 18 THEN 'Child'
        WHEN age < 40 THEN 'Adult'
        WHEN age < 65 THEN 'Middle Age'
        ELSE 'Senior'
    END AS age_group,
    count(*) AS total_encounters,
    count(DISTINCT [patient_id]) AS unique_patients
FROM facts LEFT JOIN (SELECT *, year(age(DATE '2025-10-01', date_of_birth)) AS age FROM patients) USING (patient_id)
GROUP BY ALL
