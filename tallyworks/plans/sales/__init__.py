"""Sales trend analytics: cleaned weekly sales, sales mix and the impact of a business change."""
