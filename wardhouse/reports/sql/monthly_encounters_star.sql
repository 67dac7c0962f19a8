SELECT year, month, month_name, specialty_name, encounter_type_code,
    count(*) AS total_encounters, count(DISTINCT [patient_id]) AS unique_patients
FROM facts
GROUP BY ALL
