"""Audience reports covering sessions, retention, subscriptions and account activity."""
