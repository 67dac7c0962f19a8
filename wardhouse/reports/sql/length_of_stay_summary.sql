SELECT specialty_name, encounter_type_code,
    count(*) AS total_encounters,
    count(length_of_stay_days) AS discharged,
    avg(length_of_stay_days) AS mean_stay_days,
    max(length_of_stay_days) AS longest_stay_days
FROM facts
GROUP BY ALL
