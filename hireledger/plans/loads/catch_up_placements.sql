SELECT $placements_listing FROM placements_batches_merged
