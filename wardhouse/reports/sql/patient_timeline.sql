SELECT encounter_id, date_key, patient_id,
    if(patient_id IS NULL, NULL, row_number() OVER visits) AS visit_number,
    if(patient_id IS NULL, NULL, admitted - lag(admitted) OVER visits)::INT AS days_since_previous,
    specialty_name, encounter_type_code,
    coalesce(diagnoses.codes, []) AS icd10_codes,
    coalesce(procedures.codes, []) AS cpt_codes,
    total_allowed_amount
FROM facts
LEFT JOIN (
    SELECT encounter_id, list(icd10_code ORDER BY diagnosis_sequence NULLS LAST, diagnosis_id) AS codes
    FROM diagnosis_bridge WHERE icd10_code IS NOT NULL GROUP BY encounter_id
) diagnoses USING (encounter_id)
LEFT JOIN (
    SELECT encounter_id, list(cpt_code ORDER BY procedure_date NULLS LAST, procedure_id) AS codes
    FROM procedure_bridge WHERE cpt_code IS NOT NULL GROUP BY encounter_id
) procedures USING (encounter_id)
WINDOW visits AS (PARTITION BY patient_id ORDER BY admitted, encounter_id)
