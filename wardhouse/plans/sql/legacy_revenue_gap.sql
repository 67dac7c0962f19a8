SELECT encounter_month,
    count(*) AS encounters,
    count(*) FILTER (is_dropped) AS dropped_encounters,
    sum(if(is_dropped, 0, total_allowed_amount * fan_out))::DECIMAL(38, 2) AS legacy_revenue,
    sum(if(is_dropped, 0, total_allowed_amount * (fan_out - 1)))::DECIMAL(38, 2) AS multiplied_revenue,
    sum(if(is_dropped, total_allowed_amount, 0))::DECIMAL(38, 2) AS dropped_revenue,
    sum(total_allowed_amount)::DECIMAL(38, 2) AS true_revenue
FROM (
    SELECT *,
        encounter_type IS NULL OR patient_id IS NULL OR specialty_id IS NULL OR department_id IS NULL AS is_dropped,
        (SELECT greatest(count(*), 1) FROM encounter_diagnoses l WHERE l.encounter_id = f.encounter_id)
        * (SELECT greatest(count(*), 1) FROM encounter_procedures l WHERE l.encounter_id = f.encounter_id) AS fan_out
    FROM facts f
)
GROUP BY encounter_month
