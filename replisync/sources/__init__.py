"""Readers: CSV, stored tables and replicas, JDBC, and storage listings."""
