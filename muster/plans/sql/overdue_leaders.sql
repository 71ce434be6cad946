WITH {current_reports}, {master_posts}, {alert_grid}
SELECT pax, home_ao, days_since_last_q FROM overdue
