"""Models trained on purchases and the product catalogue."""
