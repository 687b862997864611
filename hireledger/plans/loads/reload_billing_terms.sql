SELECT * FROM billing_terms_source
