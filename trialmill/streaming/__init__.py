"""Structured Streaming jobs over the update feed and the collector's log.

Versions can arrive weeks late and must still be processed, so no job uses a watermark. Each job
starts and returns a query, and resumes from its checkpoint when restarted with the same paths.
"""
