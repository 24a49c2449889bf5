"""Models fitted on Spark: elastic-net regression, regression forests and a LambdaMART ranker."""
