"""Readers and writers: warehouse tables, raw page files, JDBC and the page archive."""
