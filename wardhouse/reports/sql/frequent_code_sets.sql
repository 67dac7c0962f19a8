WITH items AS (
    SELECT encounter_id, 'D:' || icd10_code AS item FROM diagnosis_bridge WHERE icd10_code IS NOT NULL
    UNION SELECT encounter_id, 'P:' || cpt_code FROM procedure_bridge WHERE cpt_code IS NOT NULL
),
coded AS (SELECT count(DISTINCT encounter_id) AS total, greatest(5, total / 1000) AS enough FROM items),
ones AS (SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT enough FROM coded)),
twos AS (
    SELECT encounter_id, [a.item, b.item] AS codes FROM ones a JOIN ones b USING (encounter_id) WHERE b.item > a.item
    QUALIFY count(*) OVER (PARTITION BY a.item, b.item) >= (SELECT enough FROM coded)
),
threes AS (
    SELECT encounter_id, list_append(twos.codes, item) AS codes FROM twos JOIN ones USING (encounter_id)
    WHERE item > twos.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY twos.codes, item) >= (SELECT enough FROM coded)
),
fours AS (
    SELECT encounter_id, list_append(threes.codes, item) AS codes FROM threes JOIN ones USING (encounter_id)
    WHERE item > threes.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY threes.codes, item) >= (SELECT enough FROM coded)
)
SELECT codes, len(codes)::INT AS set_size, count(*) AS encounter_count, count(*) / (SELECT total FROM coded) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY codes
