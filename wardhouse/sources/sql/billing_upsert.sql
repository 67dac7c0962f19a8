SELECT billing_id,
    if(stored.billing_id IS NULL, latest.encounter_id, stored.encounter_id) AS encounter_id,
    latest.claim_amount,
    latest.allowed_amount,
    if(stored.billing_id IS NULL, latest.claim_date, stored.claim_date) AS claim_date,
    latest.claim_status,
    CASE
        WHEN stored.billing_id IS NULL THEN 'inserted'
        WHEN (stored.claim_amount, stored.allowed_amount, stored.claim_status)
            IS DISTINCT FROM (latest.claim_amount, latest.allowed_amount, latest.claim_status) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest_billing latest LEFT JOIN billing stored USING (billing_id)
