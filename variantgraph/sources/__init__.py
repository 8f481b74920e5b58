"""Readers and writers: tables, CSV comparison and relation files, GEXF export."""
