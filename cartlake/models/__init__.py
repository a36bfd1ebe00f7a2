"""Models built on the silver tables. Each trains on data before a cutoff and scores the data after it."""
