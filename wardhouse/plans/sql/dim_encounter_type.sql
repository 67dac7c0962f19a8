SELECT encounter_type AS encounter_type_code, encounter_type || ' Encounter' AS encounter_type_description
FROM (SELECT encounter_type FROM encounters UNION SELECT encounter_type FROM latest_encounters)
WHERE encounter_type IS NOT NULL
