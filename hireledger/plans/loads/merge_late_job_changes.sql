SELECT $jobs_listing FROM jobs_saves_merged
