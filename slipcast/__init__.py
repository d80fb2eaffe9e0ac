"""Predict the delay risk of software releases from issue-tracker tables using Spark."""
