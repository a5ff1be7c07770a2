"""Access to input tables, the session catalog and shared storage."""
