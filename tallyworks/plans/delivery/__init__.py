"""Food delivery: cleansing of manually entered records, courier and kitchen metrics, and platform comparison."""
