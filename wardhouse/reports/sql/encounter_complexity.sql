SELECT diagnosis_count, procedure_count > 0 AS has_procedures,
    count(*) AS total_encounters, sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_revenue
FROM facts
GROUP BY ALL
