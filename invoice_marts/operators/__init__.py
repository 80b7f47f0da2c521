"""Relational operators over the line and order models: reports, breakdowns, diagnostics."""
