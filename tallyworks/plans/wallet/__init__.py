"""Product analytics for a payment wallet: user journeys, payment failures, feature adoption and age cohorts."""
