"""Structured Streaming jobs that keep reports current as curated files arrive."""
