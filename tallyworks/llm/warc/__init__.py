"""Web archives in the WACZ format: WARC records in indexed ZIP packages."""
