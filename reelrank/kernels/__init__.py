"""Vectorised routines with no Spark SQL equivalent. Each processes one batch of bounded size."""
