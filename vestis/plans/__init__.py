"""Reports, audits, profiles, statistics, models and ready-to-run jobs."""
