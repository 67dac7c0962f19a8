SELECT encounter_id,
    CASE WHEN s.date_key IS NULL THEN 'missing' WHEN p.date_key IS NULL THEN 'surplus' ELSE 'stale' END AS status,
    if(status = 'stale', concat_ws(',',
        if(s.date_key IS DISTINCT FROM p.date_key, 'date_key', NULL),
        if(s.discharge_date_key IS DISTINCT FROM p.discharge_date_key, 'discharge_date_key', NULL),
        if(s.patient_id IS DISTINCT FROM p.patient_id, 'patient_id', NULL),
        if(s.provider_id IS DISTINCT FROM p.provider_id, 'provider_id', NULL),
        if(s.specialty_id IS DISTINCT FROM p.specialty_id, 'specialty_id', NULL),
        if(s.department_id IS DISTINCT FROM p.department_id, 'department_id', NULL),
        if(s.encounter_type IS DISTINCT FROM p.encounter_type, 'encounter_type', NULL),
        if(s.diagnosis_count <> p.diagnosis_count, 'diagnosis_count', NULL),
        if(s.procedure_count <> p.procedure_count, 'procedure_count', NULL),
        if(s.total_allowed_amount <> p.total_allowed_amount, 'total_allowed_amount', NULL),
        if(s.total_claim_amount <> p.total_claim_amount, 'total_claim_amount', NULL)
    ), NULL) AS stale_columns,
    (coalesce(p.total_allowed_amount, 0) - coalesce(s.total_allowed_amount, 0))::DECIMAL(22, 2) AS allowed_gap
FROM facts s FULL JOIN latest_facts p USING (encounter_id)
WHERE stale_columns IS DISTINCT FROM ''
