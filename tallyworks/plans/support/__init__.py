"""Service desk analytics: SLA compliance and quality for customer support and content moderation."""
