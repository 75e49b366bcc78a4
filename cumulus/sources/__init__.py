"""Readers and writers: raw feeds, the gazetteer and code tables, keyed result tables and
their text exports."""
