WITH cells AS (
    SELECT source_table AS table_name, row_id, load_date,
        unnest(['first_name', 'last_name', 'gender', 'mrn']) AS column_name,
        unnest([first_name, last_name, gender, mrn]) AS new_value
    FROM row_states WHERE source_table = 'patients'
    UNION ALL
    SELECT source_table, row_id, load_date,
        unnest(['first_name', 'last_name', 'credential']), unnest([first_name, last_name, credential])
    FROM row_states WHERE source_table = 'providers'
)
SELECT table_name, row_id, load_date, column_name, lag(new_value) OVER history AS old_value, new_value,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'cleared' ELSE 'replaced' END AS change_kind
FROM cells
WINDOW history AS (PARTITION BY table_name, row_id, column_name ORDER BY load_date NULLS FIRST)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
