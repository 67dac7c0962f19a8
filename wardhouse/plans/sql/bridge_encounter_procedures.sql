SELECT encounter_id, procedure_id, procedure_date_key FROM procedure_bridge
