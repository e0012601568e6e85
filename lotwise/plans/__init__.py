"""Jobs: each takes a session and a folder of tables, reads what it needs
with explicit schemas and returns the result DataFrame of one operator."""
