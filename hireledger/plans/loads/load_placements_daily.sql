SELECT $placements_listing FROM placements_batch_merged
