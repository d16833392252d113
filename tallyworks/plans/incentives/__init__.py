"""Sales incentives: advisor scores, payouts, and achievement across the management hierarchy."""
