"""Readers and writers: landed tables, message logs, the scored store."""
