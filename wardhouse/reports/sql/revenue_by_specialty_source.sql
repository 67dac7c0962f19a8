SELECT strftime(claim_date, '%Y-%m') AS claim_month, specialty_name,
    sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed_amount
FROM billing JOIN placed_encounters USING (encounter_id)
WHERE specialty_id IS NOT NULL
GROUP BY ALL
