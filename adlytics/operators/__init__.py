"""Reusable DataFrame operators: ranking, keyed combinations, layout, sampling."""
