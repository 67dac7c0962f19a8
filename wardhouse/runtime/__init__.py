"""Spark runtime utilities for sessions, shared scratch storage, file system access and concurrent jobs."""
