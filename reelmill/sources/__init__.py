"""Readers that parse raw files and API responses into typed rows, always with an explicit schema."""
