"""Bronze, silver and gold transformations shared by the batch and streaming branches."""
