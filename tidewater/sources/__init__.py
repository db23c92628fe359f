"""Readers and writers: files, tables, versioned tables and file layout jobs."""
