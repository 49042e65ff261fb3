"""Declared schemas, dataset readers, writers and catalog publishing."""
