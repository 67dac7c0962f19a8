SELECT *,
    ((20000 * readmissions + total_discharges) // (2 * total_discharges) * 0.0001)::DECIMAL(18, 4) AS readmission_rate
FROM (
    SELECT specialty_name,
        count(DISTINCT stay.encounter_id) AS total_discharges, count(DISTINCT visit.encounter_id) AS readmissions
    FROM placed_encounters stay
    LEFT JOIN encounters visit ON visit.patient_id = stay.patient_id
        AND visit.encounter_date > stay.discharge_date
        AND visit.encounter_date <= stay.discharge_date + INTERVAL 720 HOUR
    WHERE stay.encounter_type = 'Inpatient' AND stay.discharge_date IS NOT NULL AND specialty_id IS NOT NULL
    GROUP BY ALL
)
ORDER BY readmission_rate DESC, specialty_name NULLS FIRST
LIMIT 1
