SELECT $jobs_listing FROM jobs_batch_added
