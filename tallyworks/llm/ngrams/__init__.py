"""An n-gram language model, trained in Spark, that scores documents by probability."""
