SELECT department_id, department_name, floor, capacity FROM latest_departments
