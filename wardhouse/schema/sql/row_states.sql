-- The changes that name a production table and a row of it, each once.
identified_changes AS (
    SELECT DISTINCT *,
        CASE source_table
            WHEN 'specialties' THEN specialty_id
            WHEN 'departments' THEN department_id
            WHEN 'providers' THEN provider_id
            WHEN 'patients' THEN patient_id
            WHEN 'diagnosis_codes' THEN diagnosis_id
            WHEN 'procedure_codes' THEN procedure_id
            WHEN 'encounters' THEN encounter_id
            WHEN 'encounter_diagnoses' THEN encounter_diagnosis_id
            WHEN 'encounter_procedures' THEN encounter_procedure_id
            WHEN 'billing' THEN billing_id
        END AS row_id
    FROM source_changes
),
-- The changes that set a row's state on their load day: nothing newer had arrived by then.
applied_changes AS (
    SELECT * FROM identified_changes c
    WHERE row_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM identified_changes newer
        WHERE newer.source_table = c.source_table AND newer.row_id = c.row_id AND newer.load_date <= c.load_date
            AND (newer.update_date, newer.change_id) > (c.update_date, c.change_id)
    )
),
-- Every state that a row has had. Its extracted state has no load_date.
row_states AS (
    SELECT *, row_number() OVER (PARTITION BY source_table, row_id ORDER BY load_date DESC NULLS LAST) = 1 AS is_latest
    FROM (
        SELECT * FROM applied_changes
        UNION ALL BY NAME SELECT 'specialties' AS source_table, specialty_id AS row_id, * FROM specialties
        UNION ALL BY NAME SELECT 'departments' AS source_table, department_id AS row_id, * FROM departments
        UNION ALL BY NAME SELECT 'providers' AS source_table, provider_id AS row_id, * FROM providers
        UNION ALL BY NAME SELECT 'patients' AS source_table, patient_id AS row_id, * FROM patients
        UNION ALL BY NAME SELECT 'diagnosis_codes' AS source_table, diagnosis_id AS row_id, * FROM diagnosis_codes
        UNION ALL BY NAME SELECT 'procedure_codes' AS source_table, procedure_id AS row_id, * FROM procedure_codes
        UNION ALL BY NAME SELECT 'encounters' AS source_table, encounter_id AS row_id, * FROM encounters
        UNION ALL BY NAME
            SELECT 'encounter_diagnoses' AS source_table, encounter_diagnosis_id AS row_id, * FROM encounter_diagnoses
        UNION ALL BY NAME
            SELECT 'encounter_procedures' AS source_table, encounter_procedure_id AS row_id, * FROM encounter_procedures
        UNION ALL BY NAME SELECT 'billing' AS source_table, billing_id AS row_id, * FROM billing
    )
),
latest_specialties AS (
    SELECT specialty_id, specialty_name, specialty_code
    FROM row_states WHERE is_latest AND source_table = 'specialties'
),
latest_departments AS (
    SELECT department_id, department_name, floor, capacity
    FROM row_states WHERE is_latest AND source_table = 'departments'
),
latest_providers AS (
    SELECT provider_id, first_name, last_name, credential, specialty_id, department_id
    FROM row_states WHERE is_latest AND source_table = 'providers'
),
latest_patients AS (
    SELECT patient_id, first_name, last_name, date_of_birth, gender, mrn
    FROM row_states WHERE is_latest AND source_table = 'patients'
),
latest_diagnosis_codes AS (
    SELECT diagnosis_id, icd10_code, icd10_description
    FROM row_states WHERE is_latest AND source_table = 'diagnosis_codes'
),
latest_procedure_codes AS (
    SELECT procedure_id, cpt_code, cpt_description
    FROM row_states WHERE is_latest AND source_table = 'procedure_codes'
),
latest_encounters AS (
    SELECT encounter_id, patient_id, provider_id, encounter_type, encounter_date, discharge_date, department_id
    FROM row_states WHERE is_latest AND source_table = 'encounters'
),
latest_encounter_diagnoses AS (
    SELECT encounter_diagnosis_id, encounter_id, diagnosis_id, diagnosis_sequence
    FROM row_states WHERE is_latest AND source_table = 'encounter_diagnoses'
),
latest_encounter_procedures AS (
    SELECT encounter_procedure_id, encounter_id, procedure_id, procedure_date
    FROM row_states WHERE is_latest AND source_table = 'encounter_procedures'
),
latest_billing AS (
    SELECT billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status
    FROM row_states WHERE is_latest AND source_table = 'billing'
),
-- Each state as text, with just the columns of its table, beside the state before it.
state_steps AS (
    SELECT *,
        lag(content) OVER history AS previous_content,
        lag(tracked) OVER history AS previous_tracked,
        lag(encounter_id) OVER history AS previous_encounter_id
    FROM (
        SELECT *,
            CASE source_table
                WHEN 'specialties' THEN json_array(specialty_name, specialty_code)
                WHEN 'departments' THEN json_array(department_name, floor, capacity)
                WHEN 'providers' THEN json_array(first_name, last_name, credential, specialty_id, department_id)
                WHEN 'patients' THEN json_array(first_name, last_name, date_of_birth, gender, mrn)
                WHEN 'diagnosis_codes' THEN json_array(icd10_code, icd10_description)
                WHEN 'procedure_codes' THEN json_array(cpt_code, cpt_description)
                WHEN 'encounters' THEN
                    json_array(patient_id, provider_id, encounter_type, encounter_date, discharge_date, department_id)
                WHEN 'encounter_diagnoses' THEN json_array(encounter_id, diagnosis_id, diagnosis_sequence)
                WHEN 'encounter_procedures' THEN json_array(encounter_id, procedure_id, procedure_date)
                WHEN 'billing' THEN json_array(encounter_id, claim_amount, allowed_amount, claim_date, claim_status)
            END::VARCHAR AS content,
            CASE source_table
                WHEN 'patients' THEN json_array(first_name, last_name, gender, mrn)
                WHEN 'providers' THEN json_array(first_name || ' ' || last_name, credential)
            END::VARCHAR AS tracked
        FROM row_states
    )
    WINDOW history AS (PARTITION BY source_table, row_id ORDER BY load_date NULLS FIRST)
),
-- The states of patients and providers that open a version.
versions AS (
    SELECT *,
        first_name || ' ' || last_name AS provider_name,
        if(previous_tracked IS NULL, DATE '1900-01-01', load_date) AS effective_start_date,
        coalesce(lead(load_date) OVER history, DATE '9999-12-31') AS effective_end_date,
        lead(load_date) OVER history IS NULL AS is_current
    FROM state_steps
    WHERE tracked IS DISTINCT FROM previous_tracked
    WINDOW history AS (PARTITION BY source_table, row_id ORDER BY load_date NULLS FIRST)
)
