SELECT provider_id, credential,
    count(*) AS total_encounters,
    count(DISTINCT [patient_id]) AS unique_patients,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed_revenue,
    avg(diagnosis_count) AS mean_diagnosis_count
FROM latest_facts LEFT JOIN latest_providers USING (provider_id)
GROUP BY ALL
