"""Readers and writers: raw tables, cleaned purchases and stored stage tables."""
