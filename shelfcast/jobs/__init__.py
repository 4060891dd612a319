"""Batch jobs that read from input paths and write their results under an output path."""
