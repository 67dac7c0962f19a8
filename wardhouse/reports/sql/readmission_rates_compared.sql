SELECT *,
    ((20000 * return_visits + total_discharges) // (2 * total_discharges) * 0.0001)::DECIMAL(18, 4) AS visit_rate,
    ((20000 * readmitted_stays + total_discharges) // (2 * total_discharges) * 0.0001)::DECIMAL(18, 4) AS stay_rate
FROM (
    SELECT specialty_name,
        count(DISTINCT stay.encounter_id) AS total_discharges,
        count(DISTINCT visit.encounter_id)
            FILTER (visit.encounter_date <= stay.discharge_date + INTERVAL 720 HOUR) AS return_visits,
        count(DISTINCT stay.encounter_id)
            FILTER (visit.encounter_date::DATE - stay.discharge_date::DATE BETWEEN 1 AND 30) AS readmitted_stays
    FROM placed_encounters stay
    LEFT JOIN encounters visit ON visit.patient_id = stay.patient_id AND visit.encounter_date > stay.discharge_date
    WHERE stay.encounter_type = 'Inpatient' AND stay.encounter_date IS NOT NULL AND stay.discharge_date IS NOT NULL
    GROUP BY ALL
)
