"""Readers and writers: the three store tables, CSV import, report runs and exports."""
