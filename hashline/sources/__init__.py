"""Readers and writers: input tables, count-file deliveries and batch views."""
