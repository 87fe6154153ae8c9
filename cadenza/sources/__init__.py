"""Declared schemas, schema-checked source readers and the committed table store."""
