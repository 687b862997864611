SELECT * FROM all_submittals WHERE created_date >= DATE '2023-01-01'
