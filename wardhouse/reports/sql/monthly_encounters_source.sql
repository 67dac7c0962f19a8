SELECT strftime(encounter_date, '%Y-%m') AS encounter_month, specialty_name, encounter_type,
    count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
FROM placed_encounters
WHERE specialty_id IS NOT NULL
GROUP BY ALL
