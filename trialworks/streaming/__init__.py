"""Structured Streaming jobs that resume from a checkpoint in their output folder on restart."""
