SELECT specialty_id, specialty_name, specialty_code FROM latest_specialties
