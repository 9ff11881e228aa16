"""Sinks: table targets with replay-safe appends (JDBC or files), chunked bulk loads, file markers."""
