SELECT department_id, night::DATE AS census_date,
    count(*) AS occupied_beds,
    count(*) FILTER (discharge_date IS NULL) AS open_stays,
    if(capacity > 0, count(*) / capacity, NULL) AS occupancy
FROM (
    SELECT *,
        unnest(range(encounter_date::DATE, coalesce(discharge_date::DATE, DATE '2025-10-01'), INTERVAL 1 DAY)) AS night
    FROM encounters JOIN departments USING (department_id)
    WHERE encounter_type = 'Inpatient'
)
GROUP BY department_id, night, capacity
