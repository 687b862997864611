SELECT $placements_listing FROM placements_today_merged
