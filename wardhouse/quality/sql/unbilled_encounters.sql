SELECT encounter_id, specialty_name, encounter_type, procedure_count,
    (DATE '2025-10-01' - discharged)::INT AS days_waiting
FROM facts f
WHERE discharged IS NOT NULL AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.encounter_id = f.encounter_id)
