"""Pay analysis: the gender pay gap, salary benchmarks and premiums."""
