"""Continuous loads of the count feed with Structured Streaming, and the
batch-by-batch merge of daily totals."""
