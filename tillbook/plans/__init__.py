"""Entry points for scheduled jobs: loads, backfills, maintenance and publishing."""
