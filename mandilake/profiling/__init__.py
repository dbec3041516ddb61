"""Exploratory data analysis of the purchase feed: profiles, distributions and statistical tests."""
