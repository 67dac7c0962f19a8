WITH grouped AS (
    SELECT provider_id, readmitted::INT AS readmitted, greatest(length_of_stay_days, 0) AS days, (
        SELECT min(icd10_code) FROM diagnosis_bridge b WHERE b.encounter_id = s.encounter_id AND is_primary_diagnosis
    ) AS case_group
    FROM discharged_stays s
),
expected AS (
    SELECT *, avg(readmitted) OVER alike AS usual_share, avg(days) OVER alike AS usual_days
    FROM grouped WINDOW alike AS (PARTITION BY case_group)
)
SELECT provider_id,
    count(*) AS total_discharges,
    sum(readmitted)::BIGINT AS readmissions,
    sum(usual_share) AS expected_readmissions,
    sum(readmitted) / nullif(sum(usual_share), 0) AS readmission_ratio,
    sum(days)::BIGINT AS stay_days,
    sum(usual_days) AS expected_stay_days,
    sum(days) / nullif(sum(usual_days), 0) AS stay_ratio
FROM expected
GROUP BY provider_id
