SELECT encounter_id, diagnosis_id, diagnosis_sequence, is_primary_diagnosis FROM diagnosis_bridge
