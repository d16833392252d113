"""Anti-money-laundering monitoring: the consolidated view, detectors and periodic alert reports."""
