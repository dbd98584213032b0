"""Jobs that ingest landed payloads into the stores and maintain those stores."""
