"""Jobs built from the operators: storage analytics, request handling, run-log
analytics, replication and validation."""
