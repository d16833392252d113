"""Voice of the customer analytics: product review classification and sentiment reporting."""
