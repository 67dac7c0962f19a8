SELECT patient_id, effective_start_date, first_name, last_name, gender, mrn, effective_end_date, is_current
FROM versions
WHERE source_table = 'patients'
