"""Audits for source-to-warehouse reconciliation, history integrity and data completeness."""
