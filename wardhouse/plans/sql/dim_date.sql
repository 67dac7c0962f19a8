SELECT strftime(day, '%Y%m%d')::INT AS date_key,
    day AS calendar_date,
    day(day)::INT AS day_of_month,
    month(day)::INT AS month,
    monthname(day) AS month_name,
    quarter(day)::INT AS quarter,
    year(day)::INT AS year,
    isodow(day) >= 6 AS is_weekend
FROM (
    SELECT DISTINCT unnest(CASE source_table
        WHEN 'encounters' THEN [encounter_date::DATE, discharge_date::DATE]
        WHEN 'encounter_procedures' THEN [procedure_date]
        WHEN 'billing' THEN [claim_date]
    END) AS day
    FROM row_states
    WHERE load_date IS NULL OR is_latest
)
WHERE day IS NOT NULL
