SELECT cpt_code, encounter_type_code,
    count(*) FILTER (procedure_date IS NULL) AS undated,
    count(*) FILTER (procedure_date < admitted) AS before_admission,
    count(*) FILTER (procedure_date >= admitted AND procedure_date > discharged) AS after_discharge,
    count(*) FILTER (procedure_date BETWEEN admitted AND coalesce(discharged, procedure_date)) AS during_stay,
    avg(procedure_date - admitted) AS mean_days_from_admission
FROM procedure_bridge JOIN facts USING (encounter_id)
GROUP BY ALL
