SELECT specialty_name,
    count(*) AS claims,
    coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS total_claimed,
    coalesce(sum(allowed_amount), 0)::DECIMAL(22, 2) AS total_allowed,
    (total_claimed - total_allowed)::DECIMAL(22, 2) AS margin,
    count(*) FILTER (claim_status = 'Denied') AS denied_claims,
    ((20000 * denied_claims + claims) // (2 * claims) * 0.0001)::DECIMAL(18, 4) AS denial_rate
FROM billing JOIN facts USING (encounter_id)
GROUP BY specialty_name
