SELECT encounter_month,
    count(*) AS encounters,
    count(*) - count(patient_id) AS unknown_patient,
    count(*) - count(provider_id) AS unknown_provider,
    count(*) - count(specialty_id) AS unknown_specialty,
    count(*) - count(department_id) AS unknown_department,
    count(*) - count(encounter_type) AS unknown_type,
    count(*) - count(discharged) AS no_discharge,
    count(*) - count(allowed) AS no_allowed_amount,
    count(*) FILTER (diagnosis_count = 0) AS no_diagnosis,
    count(*) FILTER (procedure_count = 0) AS no_procedure
FROM facts
GROUP BY ALL
