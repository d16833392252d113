"""A/B testing: an exposure warehouse, significance tests, verdicts and an adjusted treatment effect model."""
