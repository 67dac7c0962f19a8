SELECT diagnosis_id, icd10_code, icd10_description FROM latest_diagnosis_codes
