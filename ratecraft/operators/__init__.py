"""Relational building blocks: audits, aggregates, ranks, splits and joins."""
