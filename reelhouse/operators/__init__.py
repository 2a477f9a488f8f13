"""Reusable DataFrame operators: ordered dedup, key merge, key resolution, split
ranking, paging and graph traversal."""
