SELECT $companies_columns FROM companies_source WHERE NOT unreadable
