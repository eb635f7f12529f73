"""Job-level plans: saved intermediate tables, per-report jobs and the full run."""
