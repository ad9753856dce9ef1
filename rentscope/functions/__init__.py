"""Column expressions for field typing and text rules, and the per-page card parser."""
