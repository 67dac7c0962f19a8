SELECT year, quarter(admitted)::INT AS quarter, isodow(admitted) >= 6 AS is_weekend,
    count(*) AS total_encounters, sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_revenue
FROM facts
GROUP BY ALL
