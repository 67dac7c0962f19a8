SELECT table_name, row_id, problem, days::INT AS days
FROM (
    SELECT 'encounters', encounter_id, 'admission_before_birth', date_of_birth - encounter_date::DATE
    FROM encounters JOIN patients USING (patient_id)
    UNION ALL
    SELECT 'encounters', encounter_id, 'discharge_before_admission', encounter_date::DATE - discharge_date::DATE
    FROM encounters WHERE discharge_date < encounter_date
    UNION ALL
    SELECT 'encounter_procedures', encounter_procedure_id,
        unnest(['procedure_before_admission', 'discharge_before_procedure']),
        unnest([encounter_date::DATE - procedure_date, procedure_date - discharge_date::DATE])
    FROM encounter_procedures JOIN encounters USING (encounter_id)
    UNION ALL
    SELECT 'billing', billing_id, 'claim_before_admission', encounter_date::DATE - claim_date
    FROM billing JOIN encounters USING (encounter_id)
) AS gaps (table_name, row_id, problem, days)
WHERE days > 0 OR problem = 'discharge_before_admission'
