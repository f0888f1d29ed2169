"""Monitoring based on run history: status, health, polling schedules, incidents and forecasts."""
