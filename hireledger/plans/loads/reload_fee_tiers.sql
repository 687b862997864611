SELECT * FROM fee_tiers_source
