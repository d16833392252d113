"""Customer loyalty: purchases per customer, loyalty points, and purchases before and after enrollment."""
