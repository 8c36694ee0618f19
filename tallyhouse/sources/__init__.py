"""Readers and writers: workbooks, CSV, catalog tables and external databases."""
