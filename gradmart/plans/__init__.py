"""End-to-end jobs that take folders, tables and a transport, and persist their results."""
