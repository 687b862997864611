SELECT $users_columns, day AS effective_date, '9999-12-31' AS end_date FROM users_today WHERE NOT unreadable
