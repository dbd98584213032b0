"""Table storage and decoders for vendor payloads."""
