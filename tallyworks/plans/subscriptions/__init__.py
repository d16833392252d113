"""Subscription analytics: churn, plan transitions, point-in-time plan mix and time to upgrade."""
