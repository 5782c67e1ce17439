"""End-to-end report jobs, from source tables to stored sheets, and their orchestration."""
