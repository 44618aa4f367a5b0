"""Readers and writers: review tables, line tables, delimited text, durable batches."""
