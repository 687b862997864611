SELECT $contacts_columns FROM contacts_source
