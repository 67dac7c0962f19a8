SELECT encounter_id, date_key, discharge_date_key, patient_id, provider_id, specialty_id, department_id,
    encounter_type, diagnosis_count, procedure_count, total_allowed_amount, total_claim_amount, length_of_stay_days,
    is_readmission_candidate
FROM facts
