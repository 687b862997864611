SELECT $jobs_listing FROM jobs_batches_merged
