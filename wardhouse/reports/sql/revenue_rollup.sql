SELECT grouping(encounter_month, specialty_name, department_name)::INT AS rolled_up,
    encounter_month, specialty_name, department_name,
    count(*) AS total_encounters,
    count(DISTINCT [patient_id]) AS unique_patients,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_revenue
FROM facts
GROUP BY CUBE (encounter_month, specialty_name, department_name)
HAVING count(*) > 0
