WITH standing AS (
    SELECT *, json_array(first_name, last_name, date_of_birth, gender)::VARCHAR AS tracked
    FROM (SELECT 1 AS load, * FROM patients UNION ALL SELECT 2, * FROM latest_patients)
    WHERE mrn <> ''
    QUALIFY patient_id = max(patient_id) OVER (PARTITION BY load, mrn)
),
opening AS (
    SELECT * FROM standing QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY mrn ORDER BY load)
)
SELECT mrn,
    if(load = min(load) OVER same_mrn, DATE '1900-01-01', DATE '2026-01-01') AS effective_start_date,
    patient_id, first_name, last_name, date_of_birth, gender,
    if(load = max(load) OVER same_mrn, DATE '9999-12-31', DATE '2026-01-01') AS effective_end_date,
    load = max(load) OVER same_mrn AS is_current
FROM opening
WINDOW same_mrn AS (PARTITION BY mrn)
