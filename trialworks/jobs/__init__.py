"""Batch jobs that read from input paths and publish results to an output directory."""
