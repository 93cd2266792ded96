"""Column expression helpers. No function in this package triggers a Spark job."""
