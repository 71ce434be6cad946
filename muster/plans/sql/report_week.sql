WITH {current_reports}, {master_posts}, {alert_grid}
SELECT week_monday, first_date FROM report_wk
