"""Streaming jobs that incrementally update tables from incoming invoice lines, files and customer rows."""
