"""PII detection and redaction. The Spark jobs are in ``redaction``."""
