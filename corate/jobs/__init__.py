"""Batch jobs that chain operators, and load and publish results under a storage root."""
