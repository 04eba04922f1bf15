"""Fraud analytics: alert queue, rule checks, account networks and model scoring."""
