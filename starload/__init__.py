"""Load fact and dimension tables into a Spark warehouse and report on them."""
