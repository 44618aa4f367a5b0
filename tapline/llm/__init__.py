"""Operators that clean and measure text collections for language-model training."""
