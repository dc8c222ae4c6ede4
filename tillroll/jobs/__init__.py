"""Batch jobs that write output. They take paths and are safe to rerun after an interruption."""
