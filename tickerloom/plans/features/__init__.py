"""Jobs that build the daily panel, model features and labels."""
