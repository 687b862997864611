SELECT $jobs_columns, day AS effective_date, '9999-12-31' AS end_date FROM jobs_today WHERE NOT unreadable
