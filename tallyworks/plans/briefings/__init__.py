"""Weekly narrative briefings on sales, reviews and influencers."""
