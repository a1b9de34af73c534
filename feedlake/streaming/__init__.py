"""Structured Streaming sources, exactly-once sinks, pipelines and jobs."""
