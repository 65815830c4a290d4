"""Cluster utilities for data skew, shared scratch storage and concurrent execution."""
