"""Payment fraud analytics: rates by segment, trends over time, detection rules and a risk model."""
