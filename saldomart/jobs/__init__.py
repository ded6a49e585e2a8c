"""Batch jobs that write and publish warehouse tables."""
