"""Feeds, marts, reports and jobs built from the operators."""
