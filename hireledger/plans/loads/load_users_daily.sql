SELECT $users_listing FROM users_batch_merged
