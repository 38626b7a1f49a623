"""Readers: stored tables, the raw API page log and landed JSON files."""
