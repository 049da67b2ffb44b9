"""Batch jobs and the transformations they share with streaming jobs."""
