SELECT strftime(claim_date, '%Y-%m') AS claim_month, claim_status,
    count(*) AS claims,
    coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS total_claimed,
    coalesce(sum(allowed_amount), 0)::DECIMAL(22, 2) AS total_allowed
FROM latest_billing
GROUP BY ALL
