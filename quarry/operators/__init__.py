"""Relational building blocks shared by several jobs."""
