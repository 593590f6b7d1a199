"""Readers for tables, files, sockets and topics, and the sinks jobs write to."""
