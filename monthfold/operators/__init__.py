"""Reusable, domain-agnostic DataFrame operators used to build jobs."""
