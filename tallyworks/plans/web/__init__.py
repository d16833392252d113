"""Web shop analytics: visits, traffic, product funnels and campaign uplift."""
