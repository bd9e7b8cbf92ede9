"""Column functions: surrogate keys, audit stamps, text cleaning, dates."""
