SELECT stay.encounter_id,
    count(visit.encounter_id) OVER (PARTITION BY stay.encounter_id) AS return_count,
    visit.encounter_id AS first_return_id,
    visit.encounter_date AS first_return_date,
    visit.encounter_type AS first_return_type
FROM encounters stay
LEFT JOIN encounters visit ON visit.patient_id = stay.patient_id
    AND visit.encounter_date > stay.discharge_date AND visit.encounter_date <= stay.discharge_date + INTERVAL 720 HOUR
WHERE stay.encounter_type = 'Inpatient' AND stay.discharge_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stay.encounter_id ORDER BY visit.encounter_date, visit.encounter_id) = 1
