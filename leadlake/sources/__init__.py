"""Readers for the job's inputs: analytics exports, CRM snapshots, rules,
the account list, paid-media cost and the job's own dead-letter output."""
