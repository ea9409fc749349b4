"""Batch jobs that build and maintain the lake. All jobs are safe to rerun."""
