"""Readers and writers: landed tables, raw sales lines, catalogue payloads and CSV outputs."""
