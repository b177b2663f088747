"""Event sources: tables, broker topics, message directories and external feeds."""
