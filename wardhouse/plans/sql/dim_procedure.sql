SELECT procedure_id, cpt_code, cpt_description FROM latest_procedure_codes
