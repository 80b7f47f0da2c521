"""Multi-step plans: the report set, reconciliation, publication and incremental merges."""
