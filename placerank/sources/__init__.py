"""Readers and writers: tables, CSV, JSON lines, rating files and result stores."""
