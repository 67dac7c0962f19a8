-- Every load day's whole report, compared with the one before. The extract has the day -infinity.
WITH days (day) AS (SELECT load_date FROM source_changes UNION SELECT DATE '-infinity'),
states AS MATERIALIZED (
    SELECT day, source_table, row_id, encounter_id, encounter_date, provider_id, specialty_id, allowed_amount
    FROM days JOIN row_states ON coalesce(load_date, DATE '-infinity') <= day
    WHERE source_table IN ('encounters', 'providers', 'specialties', 'billing')
    QUALIFY row_number() OVER (PARTITION BY day, source_table, row_id ORDER BY load_date DESC NULLS LAST) = 1
),
reports AS MATERIALIZED (
    SELECT e.day, strftime(e.encounter_date, '%Y-%m') AS encounter_month, s.row_id AS specialty_id,
        count(DISTINCT e.row_id) AS encounters, sum(b.allowed_amount) AS revenue
    FROM states e
    LEFT JOIN states p ON p.source_table = 'providers' AND p.day = e.day AND p.row_id = e.provider_id
    LEFT JOIN states s ON s.source_table = 'specialties' AND s.day = e.day AND s.row_id = p.specialty_id
    LEFT JOIN states b ON b.source_table = 'billing' AND b.day = e.day AND b.encounter_id = e.row_id
    WHERE e.source_table = 'encounters' AND e.encounter_date IS NOT NULL
    GROUP BY ALL
),
filled AS (
    SELECT days.day AS load_date, g.*,
        coalesce(r.encounters, 0) AS total_encounters, coalesce(r.revenue, 0)::DECIMAL(22, 2) AS total_allowed_revenue
    FROM days
    CROSS JOIN (SELECT DISTINCT encounter_month, specialty_id FROM reports) g
    LEFT JOIN reports r ON r.day = days.day AND r.encounter_month = g.encounter_month
        AND r.specialty_id IS NOT DISTINCT FROM g.specialty_id
)
SELECT *,
    total_encounters - lag(total_encounters) OVER history AS encounter_change,
    (total_allowed_revenue - lag(total_allowed_revenue) OVER history)::DECIMAL(22, 2) AS revenue_change
FROM filled
WINDOW history AS (PARTITION BY encounter_month, specialty_id ORDER BY load_date)
QUALIFY encounter_change <> 0 OR revenue_change <> 0
