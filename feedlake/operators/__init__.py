"""DataFrame -> DataFrame operators composed by the batch and streaming jobs."""
