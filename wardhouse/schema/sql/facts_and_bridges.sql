-- The star schema in production's ids. This file is included twice: over the extracted tables, with an empty
-- prefix, and over their latest state, with the prefix latest_.
${state}placed_encounters AS (
    SELECT e.*,
        p.provider_id IS NOT NULL AS has_provider,
        s.specialty_id,
        if(s.specialty_id IS NULL, 'Unknown', s.specialty_name) AS specialty_name
    FROM ${state}encounters e
    LEFT JOIN ${state}providers p ON p.provider_id = e.provider_id
    LEFT JOIN ${state}specialties s ON s.specialty_id = p.specialty_id
),
${state}facts AS (
    SELECT
        e.encounter_id,
        e.encounter_date::DATE AS admitted,
        e.discharge_date::DATE AS discharged,
        strftime(e.encounter_date, '%Y-%m') AS encounter_month,
        year(e.encounter_date)::INT AS year,
        month(e.encounter_date)::INT AS month,
        monthname(e.encounter_date) AS month_name,
        strftime(e.encounter_date, '%Y%m%d')::INT AS date_key,
        strftime(e.discharge_date, '%Y%m%d')::INT AS discharge_date_key,
        (SELECT patient_id FROM ${state}patients p WHERE p.patient_id = e.patient_id) AS patient_id,
        if(e.has_provider, e.provider_id, NULL) AS provider_id,
        e.specialty_id,
        e.specialty_name,
        d.department_id,
        if(d.department_id IS NULL, 'Unknown', d.department_name) AS department_name,
        d.capacity,
        e.encounter_type,
        coalesce(e.encounter_type, 'Unknown') AS encounter_type_code,
        (SELECT count(DISTINCT diagnosis_id)::INT FROM ${state}encounter_diagnoses l
            WHERE l.encounter_id = e.encounter_id) AS diagnosis_count,
        (SELECT count(DISTINCT procedure_id)::INT FROM ${state}encounter_procedures l
            WHERE l.encounter_id = e.encounter_id) AS procedure_count,
        coalesce(b.allowed, 0)::DECIMAL(22, 2) AS total_allowed_amount,
        coalesce(b.claimed, 0)::DECIMAL(22, 2) AS total_claim_amount,
        b.allowed,
        b.claimed,
        (e.discharge_date::DATE - e.encounter_date::DATE)::INT AS length_of_stay_days,
        e.encounter_type IS NOT DISTINCT FROM 'Inpatient' AS is_readmission_candidate
    FROM ${state}placed_encounters e
    LEFT JOIN ${state}departments d ON d.department_id = e.department_id
    LEFT JOIN (
        SELECT encounter_id, sum(allowed_amount) AS allowed, sum(claim_amount) AS claimed
        FROM ${state}billing GROUP BY encounter_id
    ) b ON b.encounter_id = e.encounter_id
    WHERE e.encounter_date IS NOT NULL
),
${state}discharged_stays AS (
    SELECT *, EXISTS (
        SELECT 1 FROM ${state}facts later
        WHERE later.patient_id = stay.patient_id AND later.admitted - stay.discharged BETWEEN 1 AND 30
    ) AS readmitted
    FROM ${state}facts stay
    WHERE is_readmission_candidate AND discharged IS NOT NULL
),
${state}diagnosis_bridge AS (
    SELECT encounter_id, diagnosis_id, icd10_code, diagnosis_sequence,
        diagnosis_sequence IS NOT DISTINCT FROM 1 AS is_primary_diagnosis
    FROM ${state}encounter_diagnoses
    JOIN ${state}encounters USING (encounter_id)
    JOIN ${state}diagnosis_codes USING (diagnosis_id)
    WHERE encounter_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encounter_id, diagnosis_id ORDER BY encounter_diagnosis_id DESC) = 1
),
${state}procedure_bridge AS (
    SELECT encounter_id, procedure_id, cpt_code, procedure_date,
        strftime(procedure_date, '%Y%m%d')::INT AS procedure_date_key
    FROM ${state}encounter_procedures
    JOIN ${state}encounters USING (encounter_id)
    JOIN ${state}procedure_codes USING (procedure_id)
    WHERE encounter_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encounter_id, procedure_id ORDER BY encounter_procedure_id DESC) = 1
),
${state}pair_counts AS (
    SELECT icd10_code, cpt_code, count(DISTINCT encounter_id) AS encounter_count
    FROM ${state}diagnosis_bridge JOIN ${state}procedure_bridge USING (encounter_id)
    GROUP BY ALL
)
