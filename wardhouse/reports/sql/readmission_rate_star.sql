SELECT specialty_name, count(*) AS total_discharges, count(*) FILTER (readmitted) AS readmissions,
    ((20000 * readmissions + total_discharges) // (2 * total_discharges) * 0.0001)::DECIMAL(18, 4) AS readmission_rate
FROM discharged_stays
GROUP BY specialty_name
ORDER BY readmission_rate DESC, specialty_name NULLS FIRST
LIMIT 1
