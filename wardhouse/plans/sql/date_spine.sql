WITH used (day) AS (
    SELECT unnest([DATE '2010-01-01', DATE '2035-12-31'])
    UNION ALL SELECT unnest([encounter_date::DATE, discharge_date::DATE]) FROM encounters
    UNION ALL SELECT procedure_date FROM encounter_procedures
    UNION ALL SELECT claim_date FROM billing
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key,
    day::DATE AS calendar_date,
    day(day)::INT AS day_of_month,
    month(day)::INT AS month,
    monthname(day) AS month_name,
    strftime(day, '%Y-%m') AS month_year,
    quarter(day)::INT AS quarter,
    year(day)::INT AS year,
    (dayofweek(day) + 1)::INT AS weekday,
    isodow(day) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM used)
