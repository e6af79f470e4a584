"""Data I/O: schema-validating readers, output tables, daily shards, JSON Lines and scratch storage."""
