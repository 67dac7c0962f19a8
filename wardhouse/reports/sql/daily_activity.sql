WITH used (day) AS (
    SELECT unnest([DATE '2010-01-01', DATE '2035-12-31'])
    UNION ALL SELECT unnest([encounter_date::DATE, discharge_date::DATE]) FROM encounters
    UNION ALL SELECT procedure_date FROM encounter_procedures
    UNION ALL SELECT claim_date FROM billing
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key,
    strftime(day, '%Y-%m') AS month_year,
    (dayofweek(day) + 1)::INT AS weekday,
    (SELECT count(*) FROM facts WHERE admitted = day) AS admissions,
    (SELECT count(*) FROM facts WHERE discharged = day) AS discharges,
    (SELECT count(*) FROM procedure_bridge WHERE procedure_date = day) AS procedure_count,
    coalesce((SELECT sum(total_allowed_amount) FROM facts WHERE admitted = day), 0)::DECIMAL(22, 2)
        AS total_allowed_revenue
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM used)
