SELECT icd10_code, cpt_code, encounter_count FROM pair_counts
