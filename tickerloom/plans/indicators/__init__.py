"""Jobs that compute technical indicators from raw bars."""
