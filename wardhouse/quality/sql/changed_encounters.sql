SELECT load_date, encounter_id,
    bool_or(source_table = 'encounters') AS encounter_changed,
    bool_or(source_table = 'encounter_diagnoses') AS diagnoses_changed,
    bool_or(source_table = 'encounter_procedures') AS procedures_changed,
    bool_or(source_table = 'billing') AS billing_changed
FROM (
    SELECT source_table, load_date, unnest([encounter_id, previous_encounter_id]) AS encounter_id
    FROM state_steps
    WHERE source_table IN ('encounters', 'encounter_diagnoses', 'encounter_procedures', 'billing')
        AND load_date IS NOT NULL AND content IS DISTINCT FROM previous_content
)
WHERE encounter_id IS NOT NULL
GROUP BY ALL
