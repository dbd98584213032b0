"""Jobs that compute trading signals and build user-facing views of them."""
