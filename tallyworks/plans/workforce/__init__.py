"""Workforce reporting: attrition, annual headcount and reporting lines."""
