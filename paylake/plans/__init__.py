"""Whole jobs that read, merge and publish several tables together."""
