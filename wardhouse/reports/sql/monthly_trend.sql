WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(admitted)), max(admitted), INTERVAL 1 MONTH)) AS first_day
    FROM facts
),
gap_free AS (
    SELECT names.specialty_name, first_day,
        count(encounter_id) AS total_encounters, coalesce(sum(total_allowed_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT DISTINCT specialty_name, unnest((SELECT list(first_day) FROM months)) AS first_day FROM facts) names
    LEFT JOIN facts f
        ON f.specialty_name IS NOT DISTINCT FROM names.specialty_name AND date_trunc('month', f.admitted) = first_day
    GROUP BY ALL
)
SELECT specialty_name, strftime(first_day, '%Y-%m') AS encounter_month, total_encounters, revenue,
    (revenue - lag(revenue, 1) OVER by_month)::DECIMAL(22, 2) AS change_on_month,
    (revenue - lag(revenue, 12) OVER by_month)::DECIMAL(22, 2) AS change_on_year,
    sum(revenue) OVER (PARTITION BY specialty_name, year(first_day) ORDER BY first_day)::DECIMAL(22, 2)
        AS revenue_year_to_date
FROM gap_free
WINDOW by_month AS (PARTITION BY specialty_name ORDER BY first_day)
