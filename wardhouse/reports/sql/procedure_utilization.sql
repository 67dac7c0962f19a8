SELECT cpt_code, strftime(procedure_date, '%Y-%m') AS procedure_month,
    count(*) AS procedure_count, count(DISTINCT encounter_id) AS encounter_count
FROM procedure_bridge
GROUP BY ALL
