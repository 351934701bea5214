"""Readers and writers: history tables, the message topic, keyed stores, file exports."""
