"""Read-only queries over the landing files and the raw, clean and star layers."""
