"""Declarative table definitions: columns, defaults, keys, foreign keys and check constraints."""
