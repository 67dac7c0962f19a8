SELECT year, month, month_name, specialty_name, sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_revenue
FROM facts
GROUP BY ALL
