"""txsentry: Spark jobs that screen money transfers for fraud."""
