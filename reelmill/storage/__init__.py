"""Storage for job output: layered catalog tables and scratch space on shared storage."""
