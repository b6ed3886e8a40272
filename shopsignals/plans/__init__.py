"""Runnable plans: reports over a folder of raw tables, and the batch jobs."""
