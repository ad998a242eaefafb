"""Spend forecasts for every company and service, and the budget alerts derived from them."""
