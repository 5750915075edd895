"""Scheduling and forecasting for the geocoding backlog."""
