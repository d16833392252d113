"""Validation of a raw reporting feed: cleaning rules, an audit log and a quality scorecard."""
