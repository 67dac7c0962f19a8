WITH deliveries AS (SELECT change_id, count(*) AS copies FROM source_changes GROUP BY change_id)
SELECT load_date, source_table,
    sum(copies)::BIGINT AS received,
    sum(copies - 1)::BIGINT AS repeated,
    count(*) FILTER (row_id IS NULL) AS rejected,
    count(row_id) FILTER (NOT is_applied) AS superseded,
    count(*) FILTER (is_applied) AS applied,
    count(*) FILTER (load_date - update_date::DATE > 1) AS late
FROM (SELECT *, change_id IN (SELECT change_id FROM applied_changes) AS is_applied FROM identified_changes)
JOIN deliveries USING (change_id)
GROUP BY ALL
