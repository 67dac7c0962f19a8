SELECT encounter_id, min(load_number) AS load_number
FROM (
    SELECT encounter_id, 1 AS load_number FROM encounters
    UNION ALL
    SELECT encounter_id, if(load_date <= DATE '2025-11-30', 2, 3)
    FROM source_changes WHERE source_table = 'encounters' AND encounter_id IS NOT NULL
)
GROUP BY encounter_id
