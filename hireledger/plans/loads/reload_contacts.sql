SELECT $contacts_columns FROM contacts_source WHERE epoch_ms(created_ms) >= TIMESTAMP '2021-01-01'
