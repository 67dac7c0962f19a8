SELECT patient_id, effective_start_date, first_name, last_name, gender, date_of_birth, age,
    CASE WHEN age < 18 THEN 'Child' WHEN age < 40 THEN 'Adult' WHEN age < 65 THEN 'Middle Age' ELSE 'Senior' END
        AS age_group,
    mrn, effective_end_date, is_current
FROM (
    SELECT *, year(age(coalesce(load_date, DATE '2025-10-01'), date_of_birth))::INT AS age
    FROM versions
    WHERE source_table = 'patients'
)
