"""Batch jobs that combine operators with reads, precondition checks and writes."""
