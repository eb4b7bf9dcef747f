"""Structured Streaming forms of the batch jobs: each resumes from its checkpoint and ends equal to its batch twin."""
