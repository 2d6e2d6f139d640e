"""Column-level transforms shared by batch and streaming jobs."""
