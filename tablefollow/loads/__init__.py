"""Loads outside regular polling: initial loads, repairs, validated feeds and specialized merges."""
