SELECT department_id, encounter_month, department_name, total_encounters, inpatient_days,
    (sign(inpatient_days) * ((20000 * abs(inpatient_days) + bed_days) // (2 * bed_days)) * 0.0001)::DECIMAL(18, 4)
        AS utilization
FROM (
    SELECT department_id, encounter_month, department_name,
        if(capacity > 0, capacity * day(last_day(admitted)), NULL) AS bed_days,
        count(*) AS total_encounters,
        coalesce(sum(length_of_stay_days) FILTER (is_readmission_candidate), 0)::BIGINT AS inpatient_days
    FROM facts
    GROUP BY ALL
)
