"""Readers and writers: files, JDBC tables and message topics."""
