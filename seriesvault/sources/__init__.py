"""Readers and writers: input tables, code lists, responses, remote fetch, JDBC."""
