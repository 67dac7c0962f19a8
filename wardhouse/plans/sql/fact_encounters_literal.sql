SELECT encounter_id, diagnosis_count, procedure_count, fan_out,
    (allowed * fan_out)::DECIMAL(38, 2) AS total_allowed_amount,
    (claimed * fan_out)::DECIMAL(38, 2) AS total_claim_amount,
    kept.total_allowed_amount AS true_allowed_amount,
    kept.total_claim_amount AS true_claim_amount
FROM (
    SELECT *,
        (SELECT greatest(count(*), 1) FROM encounter_diagnoses l WHERE l.encounter_id = f.encounter_id)
        * (SELECT greatest(count(*), 1) FROM encounter_procedures l WHERE l.encounter_id = f.encounter_id) AS fan_out
    FROM facts f
    WHERE encounter_type IS NOT NULL AND patient_id IS NOT NULL
        AND specialty_id IS NOT NULL AND department_id IS NOT NULL
) kept
