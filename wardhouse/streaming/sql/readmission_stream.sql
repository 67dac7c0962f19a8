SELECT stay.encounter_id, stay.patient_id, stay.discharge_date, min(visit.encounter_date) AS first_return_date
FROM encounters stay
JOIN encounters visit ON visit.patient_id = stay.patient_id
    AND visit.encounter_date > stay.discharge_date AND visit.encounter_date <= stay.discharge_date + INTERVAL 720 HOUR
WHERE stay.encounter_type = 'Inpatient'
GROUP BY ALL
