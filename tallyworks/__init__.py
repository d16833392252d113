"""Business analytics jobs for Apache Spark: experiments, fraud, compliance, sales and operations."""

__version__ = "0.1.0"
