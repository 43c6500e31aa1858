"""Reusable DataFrame operators: dedup, rule tagging, checks, refresh, joins."""
