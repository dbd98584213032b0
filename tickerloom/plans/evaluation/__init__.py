"""Jobs that evaluate logged classifier scores."""
