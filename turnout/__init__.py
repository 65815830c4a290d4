"""Attendance ingestion, curation and reporting for sports clubs, built on Apache Spark."""
