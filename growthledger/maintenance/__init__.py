"""Jobs that ingest, validate and maintain the tables used by the reports."""
