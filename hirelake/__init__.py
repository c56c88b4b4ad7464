"""Spark jobs for job-board posting data: ingest landed documents, build the
stored tables, curate them and report on skills, pay, companies and trends."""

__version__ = "0.1.0"
