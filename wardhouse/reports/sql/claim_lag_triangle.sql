SELECT *,
    CASE WHEN claim_month IS NOT NULL
        THEN sum(allowed_amount) OVER (PARTITION BY encounter_month ORDER BY claim_month NULLS LAST)
    END::DECIMAL(22, 2) AS cumulative_allowed
FROM (
    SELECT encounter_month, strftime(claim_date, '%Y-%m') AS claim_month,
        date_diff('month', admitted, claim_date)::INT AS lag_months,
        count(*) AS claims, coalesce(sum(allowed_amount), 0)::DECIMAL(22, 2) AS allowed_amount
    FROM billing JOIN facts USING (encounter_id)
    GROUP BY ALL
)
