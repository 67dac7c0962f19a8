WITH counted (table_name, row_count, filled) AS (
    SELECT 'specialties', (SELECT count(*) FROM specialties), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM specialties) c
    UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM departments) c
    UNION ALL SELECT 'providers', (SELECT count(*) FROM providers), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM providers) c
    UNION ALL SELECT 'patients', (SELECT count(*) FROM patients), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM patients) c
    UNION ALL SELECT 'diagnosis_codes', (SELECT count(*) FROM diagnosis_codes), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM diagnosis_codes) c
    UNION ALL SELECT 'procedure_codes', (SELECT count(*) FROM procedure_codes), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM procedure_codes) c
    UNION ALL SELECT 'encounters', (SELECT count(*) FROM encounters), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM encounters) c
    UNION ALL SELECT 'encounter_diagnoses', (SELECT count(*) FROM encounter_diagnoses), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM encounter_diagnoses) c
    UNION ALL SELECT 'encounter_procedures', (SELECT count(*) FROM encounter_procedures), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM encounter_procedures) c
    UNION ALL SELECT 'billing', (SELECT count(*) FROM billing), to_json(c)
    FROM (SELECT count(COLUMNS(*)) FROM billing) c
)
SELECT table_name, column_name,
    list_position(json_keys(filled), column_name)::INT AS column_position,
    row_count,
    row_count - (filled ->> column_name)::BIGINT AS null_count
FROM (SELECT *, unnest(json_keys(filled)) AS column_name FROM counted)
