SELECT encounter_id, dimension, resolved_id IS NOT NULL AS repaired, resolved_id
FROM (
    SELECT e.encounter_id,
        unnest(['patient', 'provider', 'specialty', 'department']) AS dimension,
        unnest([f.patient_id, f.provider_id, f.specialty_id, f.department_id]) AS first_id,
        unnest([pa.patient_id, pr.provider_id, s.specialty_id, d.department_id]) AS resolved_id
    FROM facts f
    JOIN encounters e ON e.encounter_id = f.encounter_id
    LEFT JOIN latest_patients pa ON pa.patient_id = e.patient_id
    LEFT JOIN latest_providers pr ON pr.provider_id = e.provider_id
    LEFT JOIN latest_specialties s ON s.specialty_id = pr.specialty_id
    LEFT JOIN latest_departments d ON d.department_id = e.department_id
)
WHERE first_id IS NULL
