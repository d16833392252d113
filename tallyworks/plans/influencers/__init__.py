"""Influencer marketing: ROI per influencer and across the portfolio."""
